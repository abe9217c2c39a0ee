"""Label dictionaries and published class subsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUBSET_SIZES = (20, 40, 60, 80)


def label_dictionary(class_names: DataFrame) -> DataFrame:
    """One name per class id, trimmed of outer blanks, case kept."""
    return class_names.groupBy("class_id").agg(
        F.trim(F.min("class_name")).alias("class_name")
    )


def class_subset(class_subsets: DataFrame, num_classes: int = 20, subset_id: int = 119) -> DataFrame:
    """The class ids of one published subset, in listed order: ``(pos, class_id)``.

    ``subset_id`` is the zero-based row number among subsets of that size.  The
    line is split on commas; blanks and empty fields are ignored and an id
    listed twice keeps its first place.
    """
    if num_classes not in SUBSET_SIZES:
        raise ValueError(f"num_classes must be one of {SUBSET_SIZES}, got {num_classes}")
    row = class_subsets.filter(
        (F.col("num_classes") == num_classes) & (F.col("subset_id") == subset_id)
    ).dropDuplicates(["num_classes", "subset_id"])
    fields = row.select(F.posexplode(F.split("line", ",")).alias("i", "field"))
    ids = fields.select("i", F.trim("field").alias("field")).filter(F.col("field") != "")
    ids = ids.select("i", F.col("field").cast("int").alias("class_id"))
    first = ids.groupBy("class_id").agg(F.min("i").alias("i"))
    # A subset lists at most 100 ids: one small window numbers them.
    return first.select(
        (F.row_number().over(Window.orderBy("i")) - 1).cast("int").alias("pos"), "class_id"
    )


def class_sets(class_subsets: DataFrame) -> DataFrame:
    """The distinct class ids ``classes`` of every published subset, read as by ``class_subset``."""
    fields = F.filter(F.transform(F.split("line", ","), lambda field: F.trim(field)), lambda field: field != "")
    return class_subsets.dropDuplicates(["num_classes", "subset_id"]).select(
        "num_classes", "subset_id", F.array_distinct(fields.cast("array<int>")).alias("classes"))
