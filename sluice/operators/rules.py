"""Rule-based tagging and rule rounds over fact tables.

A rule is data: a name plus Column conditions and assignments.  Tag rules add
a tag to an entity's tag set when their condition holds.  Fill rules set a
missing attribute of one fact from the other facts of its group; group facts
are summarised with partial aggregates (bounded by the attribute's domain)
and joined back, so a hot group is never gathered in one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.session import work_root


@dataclass(frozen=True)
class TagRule:
    """Tag ``tag`` holds when the joined text contains any of ``needles``."""

    tag: str
    needles: tuple[str, ...]


def joined_apps(apps: Column) -> Column:
    """The app list joined with ',' in order, a NULL element as 'null'."""
    return F.array_join(apps, ",", "null")


def tag_set(text: Column, rules: list[TagRule]) -> Column:
    """The sorted set of tags whose rule holds on ``text``; empty when none do."""
    hits = [F.when(F.coalesce(F.exists(F.array(*[F.lit(n) for n in r.needles]),
                                       lambda n: F.instr(text, n) > 0), F.lit(False)), F.lit(r.tag))
            for r in rules]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*hits))))


def fill_by_elimination(facts: DataFrame, group: str, attr: str, domain: list) -> DataFrame:
    """Give the one fact of a group missing ``attr`` the one unused domain value.

    Applies only when exactly one fact of the group has ``attr`` NULL and
    exactly one value of ``domain`` is used by no fact of the group.
    """
    # One count per domain value: fixed-width aggregates, however large a group.
    uses = [F.count(F.when(F.col(attr) == F.lit(v), 1)).alias(f"_u{i}") for i, v in enumerate(domain)]
    free = F.array_compact(F.array(*[F.when(F.col(f"_u{i}") == 0, F.lit(v)) for i, v in enumerate(domain)]))
    summary = (facts.groupBy(group)
               .agg(F.count(F.when(F.col(attr).isNull(), 1)).alias("_missing"), *uses)
               .withColumn("_free", free)
               .where((F.col("_missing") == 1) & (F.size("_free") == 1))
               .select(group, F.get(F.col("_free"), 0).alias("_fill")))
    joined = facts.join(summary, group, "left")
    return joined.withColumn(attr, F.coalesce(F.col(attr), F.col("_fill"))).drop("_fill").select(*facts.columns)


def seats_next_to(facts: DataFrame, group: str, pos: str, attr: str, value, last: int) -> DataFrame:
    """``group, _target``: the ``pos`` right after the only fact that has ``attr == value`` and a ``pos`` below ``last``.

    Groups where several facts, or none, are at that position are left out.
    """
    here = (F.col(attr) == value) & (F.col(pos) < last)
    anchors = (facts.groupBy(group).agg(F.count_if(here).alias("_n"), F.max(F.when(here, F.col(pos) + 1)).alias("_target"))
               .where("_n = 1").select(group, "_target"))
    return (facts.join(anchors, group).where(F.col(pos) == F.col("_target"))
            .groupBy(group, "_target").agg(F.count("*").alias("_n")).where("_n = 1").select(group, "_target"))


def fill_next_to(facts: DataFrame, group: str, pos: str, attr: str, when_value, set_value, last: int) -> DataFrame:
    """The only fact next to the only one with ``when_value`` (see ``seats_next_to``) gets ``set_value`` if it has no ``attr`` yet."""
    joined = facts.join(seats_next_to(facts, group, pos, attr, when_value, last), group, "left")
    hit = (F.col(pos) == F.col("_target")) & F.col(attr).isNull()
    return joined.withColumn(attr, F.when(hit, F.lit(set_value)).otherwise(F.col(attr))).select(*facts.columns)


def move_next_to(facts: DataFrame, group: str, pos: str, attr: str, when_value, set_value, last: int) -> DataFrame:
    """The only fact next to the only one with ``when_value`` gets ``set_value``, whatever it had; others in the group lose that value."""
    joined = facts.join(seats_next_to(facts, group, pos, attr, when_value, last), group, "left")
    known, own = F.col("_target").isNotNull(), F.col(attr)
    moved = F.when(F.col(pos) == F.col("_target"), F.lit(set_value)).when(~(known & F.coalesce(own == set_value, F.lit(False))), own)
    return joined.withColumn(attr, moved).select(*facts.columns)


def run_to_fixpoint(facts: DataFrame, rules, attrs: list[str], max_rounds: int = 10, group: str | None = None) -> DataFrame:
    """Apply ``rules`` (functions DataFrame -> DataFrame) in order, round after
    round, until a round changes none of ``attrs``.

    Rules may fill, overwrite or clear values.  With ``group``, groups do not affect each other, and
    only those that the last round changed take part in the next.  Each round's result is
    checkpointed to cut the lineage.  Reaching ``max_rounds`` without a quiet round is an error.
    """
    work_root(facts.sparkSession)
    settled, active = [], facts
    for _ in range(max_rounds):
        after = active.withColumn("_before", F.struct(*attrs))
        for rule in rules:
            after = rule(after)
        after = after.checkpoint()
        changed = after.where(~F.col("_before").eqNullSafe(F.struct(*attrs)))
        after = after.drop("_before")
        if changed.isEmpty():
            return reduce(DataFrame.unionAll, [*settled, after])
        active = after
        if group:
            groups = changed.select(group).distinct()
            settled.append(after.join(groups, group, "left_anti").select(*facts.columns))
            active = after.join(groups, group, "left_semi").select(*facts.columns).checkpoint()
    raise RuntimeError(f"rules did not settle within {max_rounds} rounds")
