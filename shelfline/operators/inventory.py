"""What JSON messages hold: every place in them and the types found there."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TYPES = {dict: "object", list: "list", str: "string", bool: "boolean", float: "number", type(None): "null"}
_PARTS = "topic string, path string, json_type string, messages long, first long, last long"


class _Members(list):
    """The members of an object as (name, value), repeated names included."""


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def places_in(body: str | None) -> set[tuple[str, str]]:
    """Each place in a JSON text with the type found there: ``$`` is the whole,
    ``.name`` a member and ``[]`` any item of a list. Text that is not exactly
    one JSON value is ``malformed`` as a whole."""
    try:
        # Numbers are not worked out, so none is too long.
        whole = json.loads(body or "", object_pairs_hook=_Members, parse_int=lambda _: 0.0,
                           parse_float=lambda _: 0.0, parse_constant=_no_constant)
    except ValueError:
        return {("$", "malformed")}
    found, waiting = set(), [("$", whole)]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, _Members):
            found.add((path, "object"))
            waiting += [(f"{path}.{name}", member) for name, member in value]
        else:
            found.add((path, _TYPES[type(value)]))
            if isinstance(value, list):
                waiting += [(f"{path}[]", item) for item in value]
    return found


def _count_places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        batch["place"] = [list(places_in(body)) for body in batch.pop("body")]
        rows = batch.explode("place", ignore_index=True)
        rows["path"], rows["json_type"] = rows["place"].str[0], rows["place"].str[1]
        # A missing time stays missing: Int64 has room for it, a float would round.
        rows["at"] = rows["at"].astype("Int64")
        yield rows.groupby(["topic", "path", "json_type"], dropna=False, as_index=False).agg(
            messages=("path", "size"), first=("at", "min"), last=("at", "max"))


def field_inventory(messages: DataFrame) -> DataFrame:
    """One row per ``topic``, ``path`` and ``json_type`` found in the JSON text
    of ``value``: the number of ``messages`` that have it and the times of the
    first and the last of them. Places are counted within each batch of messages
    first, so what is shuffled grows with the fields, not with the messages."""
    texts = messages.select("topic", F.unix_micros("timestamp").alias("at"), F.col("value").cast("string").alias("body"))
    return texts.mapInPandas(_count_places, _PARTS).groupBy("topic", "path", "json_type").agg(
        F.sum("messages").alias("messages"), F.timestamp_micros(F.min("first")).alias("first_seen"),
        F.timestamp_micros(F.max("last")).alias("last_seen"))
