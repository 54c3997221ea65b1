"""Keyed changes applied to a target table: upsert, push, bulk apply, replace.

All operators are pure ``(target, changes) -> DataFrame`` functions.  Changes
are first reduced to one row per key (a partial aggregate before the shuffle,
so a hot key costs one row per task, not one row per change), then joined to
the target once.  Keys compare null-safely, so a NULL key part matches only
NULL.  Results are meant to be written to a new location, never over the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def _key_struct(keys: list[str]) -> Column:
    return F.struct(*[F.col(k) for k in keys])


def latest_per_key(changes: DataFrame, keys: list[str], order: list[str], cols: list[str]) -> DataFrame:
    """The change with the largest ``order`` per key, via ``max_by``.

    ``groupBy`` keys compare null-safely (NULLs group together), and ``max_by``
    aggregates partially on each task before the shuffle.
    """
    ordering = F.struct(*[F.col(o) for o in order])
    payload = F.struct(*[F.col(c) for c in cols])
    return (changes.groupBy(*keys).agg(F.max_by(payload, ordering).alias("_win"))
            .select(*keys, *[F.col(f"_win.{c}").alias(c) for c in cols]))


def upsert_set(target: DataFrame, changes: DataFrame, keys: list[str], cols: list[str],
               order: list[str]) -> DataFrame:
    """Set ``cols`` on every target row matching a change key; insert unmatched keys.

    Per key the change with the largest ``order`` wins and its values are set as
    they are, NULLs included; other target columns survive.  A winning change
    whose key matches no target row becomes a new row with the other columns NULL.

    The winners (one row per key) are left-joined to the target, so a hot
    target key sits on the side adaptive execution can split; new keys come
    from an anti join against the target's distinct keys, which collapse
    before the shuffle.
    """
    win = latest_per_key(changes, keys, order, cols).withColumn("_hit", F.lit(True))
    t = target.alias("t").join(win.alias("c"), null_safe_on(target, win, keys), "left")
    updated = t.select(*[
        (F.when(F.col("c._hit").isNotNull(), F.col(f"c.{name}")).otherwise(F.col(f"t.{name}"))
         if name in cols else F.col(f"t.{name}")).alias(name)
        for name in target.columns])
    present = target.select(*keys).distinct()
    new = win.join(present, null_safe_on(win, present, keys), "left_anti")
    inserted = new.select(*[
        (F.col(name) if name in keys or name in cols else F.lit(None).cast(target.schema[name].dataType)).alias(name)
        for name in target.columns])
    return updated.unionByName(inserted)


def array_push(target: DataFrame, changes: DataFrame, keys: list[str], push_cols: list[str],
               order: list[str], push_key: str | None = None) -> DataFrame:
    """Append each change's values to the same-named arrays of matching target rows.

    Old arrays (NULL taken as empty) are followed by every matching change's
    elements, changes in ``order``, elements in their order; duplicates stay.
    Target rows without a change are unchanged; unmatched changes are dropped.
    With ``push_key``, each matching change instead appends one struct of
    ``push_cols`` to the target's ``push_key`` array.
    """
    ordering = F.struct(*[F.col(o) for o in order])
    if push_key is None:
        pieces = {c: F.coalesce(F.col(c), F.array()) for c in push_cols}
    else:
        pieces = {push_key: F.array(F.struct(*[F.col(c) for c in push_cols]))}
    pushed = (changes.groupBy(*keys)
              .agg(*[F.array_sort(F.collect_list(F.struct(ordering.alias("o"), v.alias("v")))).alias(f"_p_{c}")
                     for c, v in pieces.items()])
              .withColumn("_hit", F.lit(True)))
    joined = target.alias("t").join(pushed.alias("c"), null_safe_on(target, pushed, keys), "left")
    out = []
    for name in target.columns:
        if name in pieces:
            new = F.flatten(F.transform(F.col(f"c._p_{name}"), lambda s: s["v"]))
            old = F.coalesce(F.col(f"t.{name}"), F.array().cast(target.schema[name].dataType))
            out.append(F.when(F.col("c._hit").isNotNull(), F.concat(old, new))
                       .otherwise(F.col(f"t.{name}")).alias(name))
        else:
            out.append(F.col(f"t.{name}").alias(name))
    return joined.select(*out)


def replace_by_key(target: DataFrame, saved: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``saved`` replace every target row with their key; others are inserted."""
    kept = target.join(saved.select(*keys), null_safe_on(target, saved, keys), "left_anti")
    return kept.unionByName(saved.select(*target.columns), allowMissingColumns=False)


def key_lookup(target: DataFrame, probe: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows whose composite key occurs in ``probe``, each once (null-safe)."""
    probe_keys = probe.select(*keys).dropDuplicates(keys)
    return target.join(probe_keys, null_safe_on(target, probe_keys, keys), "left_semi")


BULK_OPS = ("insert", "update", "replace", "delete")


def bulk_apply(target: DataFrame, changes: DataFrame, keys: list[str], value_cols: list[str],
               update_cols: list[str], order: list[str]) -> DataFrame:
    """Apply insert, update, replace and delete changes per key in ``order``.

    update sets ``update_cols`` on every current row of the key, replace sets
    ``value_cols`` (a replace with no row present does nothing), delete removes
    every current row and insert adds a row.  The final state follows from
    three aggregates per key, all partial before the shuffle, so a hot key
    never gathers its changes in one place:

    * rows alive at the end are the target rows when the key was never deleted,
      plus the inserts after the key's last delete;
    * a surviving row ends with the latest update-or-replace (for
      ``update_cols``) and the latest replace (for the other value columns)
      made after the row appeared, else its own values.
    """
    ordering = F.struct(*[F.col(o) for o in order])
    ch = changes.where(F.col("op").isin(list(BULK_OPS)))
    upd_payload = F.struct(ordering.alias("o"), *[F.col(c) for c in update_cols])
    rep_payload = F.struct(ordering.alias("o"), *[F.col(c) for c in value_cols])
    per_key = (ch.groupBy(*keys).agg(
        F.max(F.when(F.col("op") == "delete", ordering)).alias("_del"),
        F.max_by(F.when(F.col("op").isin("update", "replace"), upd_payload),
                 F.when(F.col("op").isin("update", "replace"), ordering)).alias("_upd"),
        F.max_by(F.when(F.col("op") == "replace", rep_payload),
                 F.when(F.col("op") == "replace", ordering)).alias("_rep"))
        .withColumn("_hit", F.lit(True)))

    def settle(c: str, own: Column, born: Column | None) -> Column:
        src = "_upd" if c in update_cols else "_rep"
        later = F.col(f"k.{src}").isNotNull()
        if born is not None:
            later = later & (F.col(f"k.{src}.o") > born)
        return F.when(later, F.col(f"k.{src}.{c}")).otherwise(own)

    t = target.alias("t").join(per_key.alias("k"), null_safe_on(target, per_key, keys), "left")
    kept = t.where(F.col("k._del").isNull()).select(*[
        (settle(c, F.col(f"t.{c}"), None) if c in value_cols else F.col(f"t.{c}")).alias(c)
        for c in target.columns])

    inserts = ch.where(F.col("op") == "insert").distinct() \
        .withColumn("_born", ordering)
    i = inserts.alias("i").join(per_key.alias("k"), null_safe_on(inserts, per_key, keys), "inner")
    added = i.where(F.col("k._del").isNull() | (F.col("i._born") > F.col("k._del"))).select(*[
        (F.col(f"i.{c}") if c in keys else
         settle(c, F.col(f"i.{c}"), F.col("i._born")) if c in value_cols else
         F.lit(None).cast(target.schema[c].dataType)).alias(c)
        for c in target.columns])
    return kept.unionByName(added)


def latest_row_per_key(frame: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row with the largest ``order`` per key (a later row replaces an earlier)."""
    cols = [c for c in frame.columns if c not in keys]
    return latest_per_key(frame, keys, order, cols).select(*frame.columns)


def append_positions(existing: DataFrame, new_items: DataFrame, key: str, order: list[str],
                     pos: str = "pos") -> DataFrame:
    """Give new items positions after each key's largest existing position.

    New items of a key take ``max(pos) + 1, + 2, ...`` in ``order`` (from 0 for
    an empty list).  The per-key numbering is distributed (see
    :func:`sluice.operators.ordinals.ordinals`), so a hot list is numbered by
    many tasks.
    """
    from sluice.operators.ordinals import ordinals

    tops = existing.groupBy(key).agg(F.max(pos).alias("_top"))
    numbered = ordinals(new_items, [key], order, "_n")
    return (numbered.join(tops, key, "left")
            .withColumn(pos, (F.coalesce(F.col("_top"), F.lit(-1)) + F.col("_n") + 1).cast("long"))
            .drop("_n", "_top"))
