"""Rule jobs: interest tags from installed apps, and seat facts filled by rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import documents as D
from sluice.operators import rules as R
from sluice.plans.common import table
from sluice.session import new_run_dir

# Interest tags and the text fragments of app names that imply them.
TAG_RULES = [
    R.TagRule("母婴", ("孕", "宝宝", "育儿")),
    R.TagRule("大学生", ("四级", "六级", "大学")),
]
SEATS = [1, 2, 3, 4]
COLORS = ["teal", "amber", "plum", "sand"]


def tag_users(spark: SparkSession, root: str) -> DataFrame:
    """Each app list row with the interest tags its apps imply."""
    lists = table(spark, root, "app_lists")
    return lists.select("uid", "updated_at", R.tag_set(R.joined_apps(F.col("apps")), TAG_RULES).alias("tags"))


def tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Users per tag, from each user's latest app lists."""
    tagged = tag_users(spark, root)
    latest = tagged.groupBy("uid").agg(F.max("updated_at").alias("updated_at"))
    current = tagged.join(latest, ["uid", "updated_at"], "left_semi")
    return (current.select("uid", F.explode("tags").alias("tag")).distinct()
            .groupBy("tag").agg(F.count(F.lit(1)).alias("users")))


def _facts(spark, root) -> DataFrame:
    return table(spark, root, "seat_facts").select("group_id", "name", "pos", "color")


def fill_by_elimination(spark: SparkSession, root: str) -> DataFrame:
    """Seat and color filled where exactly one unused value remains (one pass)."""
    facts = _facts(spark, root)
    pos = R.fill_by_elimination(facts, "group_id", "pos", SEATS)
    color = R.fill_by_elimination(facts, "group_id", "color", COLORS)
    return pos.alias("p").join(color.alias("c"), ["group_id", "name"]).select(
        "group_id", "name", F.col("p.pos").alias("pos"), F.col("c.color").alias("color"))


def pair_rule(spark: SparkSession, root: str) -> DataFrame:
    """The person seated right of the only amber wearer wears teal (one pass)."""
    return R.fill_next_to(_facts(spark, root), "group_id", "pos", "color", "amber", "teal", SEATS[-1])


def rule_fixpoint(spark: SparkSession, root: str) -> DataFrame:
    """Elimination and pair rules applied in rounds until nothing changes."""
    rules = [
        lambda f: R.fill_by_elimination(f, "group_id", "pos", SEATS),
        lambda f: R.fill_by_elimination(f, "group_id", "color", COLORS),
        lambda f: R.fill_next_to(f, "group_id", "pos", "color", "amber", "teal", SEATS[-1]),
    ]
    return R.run_to_fixpoint(_facts(spark, root), rules, ["pos", "color"], max_rounds=10, group="group_id")


def correct_facts(spark: SparkSession, root: str) -> DataFrame:
    """Seat facts after a rule that overwrites wrong colors, and what follows from that.

    The person right of the only sand wearer wears plum, and nobody else in the group does.
    ``corrected`` marks known colors that did not hold.
    """
    rules = [
        lambda f: R.fill_by_elimination(f, "group_id", "pos", SEATS),
        lambda f: R.move_next_to(f, "group_id", "pos", "color", "sand", "plum", SEATS[-1]),
        lambda f: R.fill_by_elimination(f, "group_id", "color", COLORS),
    ]
    facts = _facts(spark, root).withColumn("known", F.col("color"))
    settled = R.run_to_fixpoint(facts, rules, ["pos", "color"], max_rounds=50, group="group_id")
    corrected = F.col("known").isNotNull() & ~F.col("known").eqNullSafe(F.col("color"))
    return settled.select("group_id", "name", "pos", "color", corrected.alias("corrected"))


def tag_collection(spark: SparkSession, root: str) -> DataFrame:
    """Every customer document with the interest tags that its apps imply, saved as a collection.

    Tags that a document already has stay.  Tagging the result again changes nothing.
    """
    docs = table(spark, root, "profiles")
    parsed = D.parse_documents(docs.select("_id", "doc"), keep=["doc"])
    apps = F.transform(D.elements(F.col("v"), "apps"), lambda x: F.coalesce(D.text_of(x), F.lit("null")))
    own = F.filter(F.transform(D.elements(F.col("v"), "tags"), lambda x: F.when(D.value_kind(x) == "string", D.text_of(x))),
                   lambda x: x.isNotNull())
    found = parsed.withColumn("found", R.tag_set(F.array_join(apps, ","), TAG_RULES))
    tags = F.array_sort(F.array_union("found", F.coalesce(own, F.array().cast("array<string>"))))
    tagged = found.withColumn("tags", tags).select("_id", "tags", F.when(
        F.size("found") > 0, D.json_of(D.with_field(F.col("v"), "tags", F.col("tags")))).otherwise(F.col("doc")).alias("doc"))
    out = f"{new_run_dir(spark, 'tag-collection')}/profiles"
    tagged.write.parquet(out)
    return spark.read.schema(tagged.schema).parquet(out)
