"""The sequential step of jump detection, vectorised over an Arrow batch of hourly tracks.

This runs in NumPy because a window function cannot skip rows that it has itself rejected. A batch's tracks are
concatenated into flat arrays, and every ping gets a pointer to the ping that would be accepted next.

A track's carry (``debt``) is the number of consecutive rejected pings immediately before it. Its lookback
(``borrowed``) pings are those copied from the previous slice.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fleetwake.functions.geo import EARTH_RADIUS_M, MPS_TO_KMH
from fleetwake.functions.times import MICROS_PER_SECOND


@dataclass(frozen=True)
class JumpRule:
    """Accept a ping if it is reachable at ``max_kmh`` from the last accepted one, or over ``memory`` seconds later."""

    max_kmh: float
    memory: int

    def debts_passed_on(self, tracks: pa.ListArray) -> pa.ListArray:
        """Return each track's carry-out (trailing rejected pings) for every carry-in from 0 to its lookback count."""
        successor, starts, stops, borrowed = self._link(tracks)
        last_accepted = successor
        while not np.array_equal(
            advanced := last_accepted[last_accepted], last_accepted
        ):
            last_accepted = advanced
        offsets = np.r_[0, np.cumsum(borrowed + 1)]
        track_id = np.repeat(np.arange(len(tracks)), borrowed + 1)
        first = self._first_accepted(
            starts[track_id],
            borrowed[track_id],
            np.arange(offsets[-1]) - offsets[track_id],
        )
        return self._as_lists(offsets, stops[track_id] - 1 - last_accepted[first])

    def anchors(self, tracks: pa.ListArray, carry_in: pa.Array) -> pa.ListArray:
        """Return the in-track index of the last accepted ping for each rejected ping, and -1 for all others."""
        successor, starts, stops, borrowed = self._link(tracks)
        accepted = np.zeros(len(successor), dtype=bool)
        frontier = self._first_accepted(starts, borrowed, carry_in.to_numpy())
        while frontier.size:
            accepted[frontier] = True
            frontier = successor[frontier[successor[frontier] != frontier]]
        index = np.arange(len(successor))
        anchor = np.maximum.accumulate(np.where(accepted, index, 0)) - np.repeat(
            starts, stops - starts
        )
        in_slice = index >= np.repeat(starts + borrowed, stops - starts)
        return self._as_lists(
            np.r_[0, stops], np.where(in_slice & ~accepted, anchor, -1)
        )

    def _link(
        self, tracks: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each ping's successor (itself if it has none) and each track's start, stop and lookback count."""
        micros, latitude, longitude, is_borrowed = (
            column.to_numpy(zero_copy_only=False)
            for column in tracks.flatten().flatten()
        )
        lat = np.radians(latitude)
        lon = np.radians(longitude)
        lengths = tracks.value_lengths().to_numpy()
        stops = np.cumsum(lengths)
        starts = stops - lengths
        track_stop = np.repeat(stops, lengths)

        successor = np.arange(len(micros))
        origin, step = successor.copy(), 1
        while (origin := origin[origin + step < track_stop[origin]]).size:
            target = origin + step
            seconds = (micros[target] - micros[origin]) / MICROS_PER_SECOND
            sin_dlat = np.sin((lat[target] - lat[origin]) / 2)
            sin_dlon = np.sin((lon[target] - lon[origin]) / 2)
            half_chord = np.sqrt(
                sin_dlat * sin_dlat
                + np.cos(lat[origin]) * np.cos(lat[target]) * sin_dlon * sin_dlon
            )
            metres = 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(half_chord, 1))
            accepted = (seconds > self.memory) | (
                metres * MPS_TO_KMH <= self.max_kmh * seconds
            )
            successor[origin[accepted]] = target[accepted]
            origin, step = origin[~accepted], step + 1
        return (
            successor,
            starts,
            stops,
            np.add.reduceat(is_borrowed.astype(np.int64), starts),
        )

    @staticmethod
    def _first_accepted(
        starts: np.ndarray, borrowed: np.ndarray, carry_in: np.ndarray
    ) -> np.ndarray:
        """Return the index of the lookback ping selected by the carry, or the first in-slice ping if out of range."""
        return starts + np.where(carry_in < borrowed, borrowed - 1 - carry_in, borrowed)

    @staticmethod
    def _as_lists(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(values, pa.int32())
        )
