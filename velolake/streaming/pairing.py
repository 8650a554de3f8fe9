"""Stateful pairing of streamed sightings. Spark's state store holds one row per bike and no sighting history.

This is the only fleet job that runs Python on the executors, where it requires pandas and PyArrow. It only pairs
consecutive sightings; distances and classifications use the same expressions as the batch jobs.
"""

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

_STATE_SCHEMA = "highest_id bigint, snapshot_id bigint, micros bigint, lat double, lng double, has_place boolean, place_uid bigint"
_PAIR_SIDES = ("earlier", "later")


def pair_moved_sightings(sightings: DataFrame, initial_status: DataFrame) -> DataFrame:
    """Return a stream of `bike_number`, its `earlier` status and a `later` sighting whenever the position changes.

    `initial_status` is a stream of prior statuses that seed the state without emitting pairs. Within a batch, a bike's
    sightings are processed in `snapshot_id` order, with at most one expected per poll. A sighting replaces the status
    only if it is strictly newer, so a late sighting is paired in reverse time order. A sighting that is neither newer
    nor higher in id than all previous ones is treated as a duplicate. Sightings with a null id or time are ignored.
    """
    packed_rows = _pack_sightings(sightings, is_new=True).union(
        _pack_sightings(initial_status, is_new=False)
    )
    pairs = packed_rows.groupBy("bike_number").applyInPandasWithState(
        _make_pairing_function(),
        outputStructType="bike_number string, earlier array<double>, later array<double>",
        stateStructType=_STATE_SCHEMA,
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    return pairs.selectExpr(
        "bike_number",
        *(f"{_unpack_sighting_expr(side)} AS {side}" for side in _PAIR_SIDES),
    )


def read_checkpoint_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read each bike's status from the checkpoint of a `pair_moved_sightings` job, as of its last committed batch."""
    state_rows = spark.read.format("statestore").load(checkpoint)
    status = state_rows.selectExpr(
        "key.bike_number", f"{_sighting_expr('value.groupState.')} AS status"
    )
    return status.select("bike_number", "status.*")


def _sighting_expr(prefix: str) -> str:
    return f"""struct(
        {prefix}snapshot_id AS snapshot_id,
        timestamp_micros({prefix}micros) AS fetched_at,
        if({prefix}has_place, {prefix}place_uid, NULL) AS place_uid,
        nanvl({prefix}lat, NULL) AS lat,
        nanvl({prefix}lng, NULL) AS lng)"""


def _pack_sightings(rows: DataFrame, is_new: bool) -> DataFrame:
    """Pack each sighting into one array, since every column adds pandas conversion overhead per bike and batch.

    The array holds `is_new`, id, time, lat, lng, a has-place flag and the place id. Each 64-bit integer is split
    into two 32-bit halves, which doubles represent exactly.
    """

    def split_int64(expr: str) -> str:
        return f"shiftright(bigint({expr}), 32), {expr} & {2**32 - 1}"

    array_expr = f"""array(
        {int(is_new)}, {split_int64("snapshot_id")}, {split_int64("unix_micros(fetched_at)")},
        coalesce(lat, double('NaN')), coalesce(lng, double('NaN')),
        int(place_uid IS NOT NULL), {split_int64("coalesce(place_uid, 0)")})"""
    valid_rows = rows.where("snapshot_id IS NOT NULL AND fetched_at IS NOT NULL")
    return valid_rows.selectExpr("bike_number", f"{array_expr} AS packed")


def _unpack_sighting_expr(packed: str) -> str:
    def unpack_int64(index: int) -> str:
        return (
            f"shiftleft(bigint({packed}[{index}]), 32) | bigint({packed}[{index + 1}])"
        )

    return f"""struct(
        {unpack_int64(1)} AS snapshot_id,
        timestamp_micros({unpack_int64(3)}) AS fetched_at,
        if({packed}[7] = 1, {unpack_int64(8)}, NULL) AS place_uid,
        nanvl({packed}[5], NULL) AS lat,
        nanvl({packed}[6], NULL) AS lng)"""


def _make_pairing_function() -> Callable:
    """Build the state update function. As a closure it is pickled by value, so executors do not need this library."""
    columns = ["bike_number", *_PAIR_SIDES]

    def update_state(key: tuple, frames: Iterable, state: GroupState) -> Iterator:
        import numpy as np
        import pandas as pd

        def unpack_int64(index: int) -> np.ndarray:
            return rows[:, index].astype(np.int64) << 32 | rows[:, index + 1].astype(
                np.int64
            )

        incoming = np.array(
            [packed for frame in frames for packed in frame["packed"].to_numpy()]
        )
        incoming = incoming[np.lexsort(incoming.T[::-1])]
        # The first row holds the status from before this batch.
        rows = np.concatenate([incoming[:1], incoming])
        has_state = state.exists
        if has_state:
            highest_id, snapshot_id, micros, *position, place_uid = state.get
            rows[0] = (
                0,
                *divmod(snapshot_id, 2**32),
                *divmod(micros, 2**32),
                *position,
                *divmod(place_uid, 2**32),
            )
        ids, times = unpack_int64(1), unpack_int64(3)
        max_ids = np.maximum.accumulate(
            np.maximum(ids, highest_id) if has_state else ids
        )
        is_newer = times[1:] > np.maximum.accumulate(times)[:-1]
        status_indices = np.maximum.accumulate(
            np.concatenate([[0], is_newer * np.arange(1, len(rows))])
        )
        earlier = rows[status_indices[:-1]]
        last_idx = status_indices[-1]
        is_unseen = (incoming[:, 0] == 1) & (is_newer | (ids[1:] > max_ids[:-1]))
        pair_mask = is_unseen & (
            np.abs(incoming[:, 5:7] - earlier[:, 5:7]).sum(axis=1) > 0
        )

        lat, lng, has_place, high_bits, low_bits = rows[last_idx, 5:].tolist()
        place_uid = int(high_bits) << 32 | int(low_bits)
        state.update(
            (
                int(max_ids[-1]),
                int(ids[last_idx]),
                int(times[last_idx]),
                lat,
                lng,
                bool(has_place),
                place_uid,
            )
        )
        if pairs := [
            (*key, *pair)
            for pair in zip(earlier[pair_mask].tolist(), incoming[pair_mask].tolist())
        ]:
            yield pd.DataFrame(pairs, columns=columns, dtype=object)

    return update_state
