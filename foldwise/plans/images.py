"""The image study: class subsets, validation tails, preprocessing and batches.

``study_dataset`` builds the training data of one study: valid images of the
chosen class subset, re-uploads counted once, with train, validation (the
tail of the train images in id order) and test roles.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.functions import pixels as px
from foldwise.operators import images as ops
from foldwise.operators.classifier import class_probabilities, train_head
from foldwise.operators.convolution import FrozenNetwork, feature_maps, mean_per_channel
from foldwise.operators.evaluate import class_errors, count_hits_within, log_loss_expr
from foldwise.operators.rank import global_rank
from foldwise.operators.runs import CONFIG_FIELDS
from foldwise.session import lasting_dir
from foldwise.sources.classes import class_sets, class_subset, label_dictionary as clean_dictionary
from foldwise.sources.runlog import write_run_log
from foldwise.sources.sinks import write_table
from foldwise.sources.tables import read_table

SEED = 75
NUM_LABELS = 100
NUM_CLASSES = 20
SUBSET_ID = 119
SIZE = 64


def _images(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "images")


def _subset(spark, data_dir, num_classes=NUM_CLASSES, subset_id=SUBSET_ID) -> DataFrame:
    return class_subset(read_table(spark, data_dir, "class_subsets"), num_classes, subset_id)


# ---------------------------------------------------------------- dictionaries and subsets


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean name per class id."""
    return clean_dictionary(read_table(spark, data_dir, "class_names"))


LABEL_DICTIONARY_SQL = """
SELECT class_id, trim(min(class_name)) AS class_name FROM class_names GROUP BY class_id
"""


def load_class_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ids of the 20-class subset 119, in listed order."""
    return _subset(spark, data_dir)


LOAD_CLASS_SUBSET_SQL = """
WITH row AS (
  SELECT DISTINCT line FROM class_subsets WHERE num_classes = 20 AND subset_id = 119
), f AS (
  SELECT trim(unnest(string_split(line, ','))) AS field,
         generate_subscripts(string_split(line, ','), 1) AS i
  FROM row
), ids AS (
  SELECT CAST(field AS INTEGER) AS class_id, min(i) AS i FROM f WHERE field <> '' GROUP BY 1
)
SELECT (row_number() OVER (ORDER BY i) - 1)::INTEGER AS pos, class_id FROM ids
"""


def images_in_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images whose label is in the subset, labels kept as original ids.

    The subset lists at most 100 ids, a table of proven size: it is broadcast
    into a semi join, so the image table is never shuffled.
    """
    ids = _subset(spark, data_dir).select(F.col("class_id").alias("label"))
    imgs = _images(spark, data_dir).select("image_id", "split", "label")
    return imgs.join(F.broadcast(ids), "label", "left_semi").select("image_id", "split", "label")


def images_decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every image with the name of its class (null when unknown)."""
    names = label_dictionary(spark, data_dir).withColumnRenamed("class_id", "label")
    imgs = _images(spark, data_dir).select("image_id", "label")
    # The dictionary has one row per class (100 here); it is broadcast.
    return imgs.join(F.broadcast(names), "label", "left").select("image_id", "label", "class_name")


IMAGES_IN_SUBSET_SQL = LOAD_CLASS_SUBSET_SQL.replace(
    "SELECT (row_number() OVER (ORDER BY i) - 1)::INTEGER AS pos, class_id FROM ids",
    "SELECT image_id, split, label FROM images WHERE label IN (SELECT class_id FROM ids)",
)

IMAGES_DECODE_LABELS_SQL = """
WITH d AS (SELECT class_id, trim(min(class_name)) AS class_name FROM class_names GROUP BY class_id)
SELECT i.image_id, i.label, d.class_name FROM images i LEFT JOIN d ON d.class_id = i.label
"""

# ---------------------------------------------------------------- validation and profiling


def validate_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reason each rejected image fails; valid images are written partitioned
    by split and rejected ones to a quarantine table."""
    report = ops.validation_report(_images(spark, data_dir))
    write_table(report.filter("valid").drop("reason", "valid", "n_pixels"), "images_valid", ["split"])
    write_table(report.filter(~F.col("valid")).select("image_id", "split", "label", "reason"),
                "images_quarantine")
    return report.select("image_id", "split", "label", "n_pixels", "valid", "reason")


VALIDATE_IMAGES_SQL = """
SELECT image_id, split, label, len(pixels)::INTEGER AS n_pixels, reason IS NULL AS valid, reason
FROM (
  SELECT *, CASE
    WHEN height <= 0 OR width <= 0 OR channels <= 0 OR len(pixels) <> height * width * channels
      THEN 'shape'
    WHEN list_bool_or(list_transform(pixels, lambda p: p < 0 OR p > 255 OR p IS NULL)) THEN 'range'
    WHEN label IS NULL OR label < 0 OR label > 99 THEN 'label'
  END AS reason
  FROM images
)
"""


def images_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored, distinct and invalid images per split and class, with the class share."""
    report = ops.validation_report(_images(spark, data_dir))
    per = report.groupBy("split", "label").agg(
        F.count(F.lit(1)).alias("n_images"),
        F.count_distinct("pixels").alias("n_unique"),
        F.count_if(~F.col("valid")).alias("n_invalid"),
    )
    totals = per.groupBy("split").agg(F.sum("n_images").alias("_total"))
    return per.join(F.broadcast(totals), "split").withColumn(
        "share", F.col("n_images") / F.col("_total")
    ).drop("_total")


def images_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of images with identical pixels and shape, with the copy kept."""
    groups = _images(spark, data_dir).groupBy("height", "width", "channels", "pixels").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_sort(F.collect_list("image_id")).alias("image_ids"),
        F.size(F.collect_set("label")).alias("n_labels"),
        F.array_sort(F.collect_set("split")).alias("splits"),
    )
    return groups.filter(F.col("n") >= 2).select(
        F.col("image_ids")[0].alias("keep_id"), "image_ids", F.col("n").cast("int").alias("n_copies"),
        F.col("n_labels").cast("int"), "splits",
    )


def images_channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of each colour channel on the 0-1 scale.

    Each image contributes exact integer counts, sums and sums of squares per
    channel (higher-order functions in the JVM); one aggregate adds them up.
    """
    imgs = ops.valid_pixels(_images(spark, data_dir)).filter(
        (F.col("split") == "train") & (F.col("channels") == 3)
    )
    per = imgs.select(F.explode(F.expr(
        "transform(sequence(0, 2), c -> named_struct('channel', c, "
        "'n', (size(pixels) - c + 2) div 3, "
        "'s', aggregate(sequence(c, size(pixels) - 1, 3), 0L, (a, k) -> a + pixels[k]), "
        "'ss', aggregate(sequence(c, size(pixels) - 1, 3), 0L, "
        "(a, k) -> a + CAST(pixels[k] AS BIGINT) * pixels[k])))"
    )).alias("s")).select("s.*")
    agg = per.groupBy("channel").agg(
        F.sum("n").alias("n_values"), F.sum("s").alias("s"), F.sum("ss").alias("ss")
    )
    mean_code = F.col("s") / F.col("n_values")
    var_code = F.greatest(F.col("ss") / F.col("n_values") - mean_code * mean_code, F.lit(0.0))
    return agg.select(
        F.col("channel").cast("int"), F.col("n_values").cast("long"),
        (mean_code / 255).alias("mean"), (F.sqrt(var_code) / 255).alias("std"),
    )


# ---------------------------------------------------------------- per-image transforms


def images_global_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per image and channel: the mean and the maximum code."""
    imgs = ops.valid_pixels(_images(spark, data_dir))
    return imgs.select(
        "image_id", "channels",
        px.channel_pool("pixels", "channels", "avg").alias("avg_pool"),
        px.channel_pool("pixels", "channels", "max").alias("max_pool"),
    )


def images_rescale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes multiplied by 1/255 as doubles, order kept."""
    imgs = ops.valid_pixels(_images(spark, data_dir))
    return imgs.select("image_id", "height", "width", "channels",
                       px.rescaled(F.col("pixels")).alias("pixels"))


def images_resize(spark: SparkSession, data_dir: str, size: int = SIZE) -> DataFrame:
    """Every valid image resampled to ``size x size`` by half-pixel bilinear."""
    return ops.resize(ops.valid_pixels(_images(spark, data_dir)), size, size)


def images_random_flip(spark: SparkSession, data_dir: str, epoch: int = 0) -> DataFrame:
    """About half of the images mirrored left to right, by a seeded hash of id and pass."""
    imgs = _images(spark, data_dir).filter(px.shape_ok())
    flip = ops.flip_draw(SEED, epoch, F.col("image_id"))
    return imgs.select(
        "image_id", flip.alias("flipped"),
        F.when(flip, px.flipped()).otherwise(F.col("pixels")).alias("pixels"),
    )


def images_random_height(spark: SparkSession, data_dir: str) -> DataFrame:
    """Height stretched by a seeded factor within 3/32 either way, width kept."""
    imgs = ops.valid_pixels(_images(spark, data_dir))
    h = ops.stretched_size(F.col("height"), f"height{SEED}", F.col("image_id"))
    return ops.resize(imgs, h, None).select("image_id", "height", "width", "pixels")


def images_random_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Width stretched by a seeded factor within 3/32 either way, height kept."""
    imgs = ops.valid_pixels(_images(spark, data_dir))
    w = ops.stretched_size(F.col("width"), f"width{SEED}", F.col("image_id"))
    return ops.resize(imgs, None, w).select("image_id", "height", "width", "pixels")


# ---------------------------------------------------------------- positions and splits


def images_take_positions(spark: SparkSession, data_dir: str, positions=(2, 0, 2)) -> DataFrame:
    """Images gathered by zero-based position in image-id order, keeping the
    order and repeats of the requested positions; a bad position fails."""
    imgs = _images(spark, data_dir).select("image_id")
    n = imgs.count()
    bad = [p for p in positions if p < 0 or p >= n]
    if bad:
        raise IndexError(f"positions {bad} outside 0..{n - 1}")
    ranked = global_rank(imgs, ["image_id"]).select(
        (F.col("rank") - 1).alias("position"), "image_id"
    )
    wanted = spark.createDataFrame(
        [(i, int(p)) for i, p in enumerate(positions)], "out_pos int, position bigint"
    )
    # The request list is a parameter of proven size: broadcast it.
    return ranked.join(F.broadcast(wanted), "position").select("out_pos", "position", "image_id")


def images_validation_split(spark: SparkSession, data_dir: str, pct: float = 0.15) -> DataFrame:
    """The last 15% of the train images in id order become validation."""
    imgs = _images(spark, data_dir).select("image_id", "split")
    train = ops.tail_validation(imgs.filter(F.col("split") == "train"), pct)
    test = imgs.filter(F.col("split") != "train").select("image_id", F.col("split").alias("role"))
    return train.select("image_id", "role").unionByName(test).withColumnRenamed("role", "split")


IMAGES_VALIDATION_SPLIT_SQL = """
WITH t AS (
  SELECT image_id, row_number() OVER (ORDER BY image_id) AS rank, count(*) OVER () AS n
  FROM images WHERE split = 'train'
)
SELECT image_id, CASE WHEN rank > n - round_even(0.15 * n, 0) THEN 'val' ELSE 'train' END AS split
FROM t
UNION ALL
SELECT image_id, split FROM images WHERE split <> 'train'
"""


def study_dataset(spark: SparkSession, data_dir: str, pct: float = 0.15) -> DataFrame:
    """Valid images of the class subset, re-uploads once, with their roles.

    The images are written once; counts, ranks and roles then read their ids alone.
    """
    ids = _subset(spark, data_dir).select(F.col("class_id").alias("label"))
    imgs = ops.valid_pixels(_images(spark, data_dir)).filter(F.col("channels") == 3)
    imgs = imgs.join(F.broadcast(ids), "label", "left_semi")
    _, kept = write_table(ops.without_reuploads(imgs), "study_candidates")
    train = ops.tail_validation(kept.filter(F.col("split") == "train"), pct)
    test = kept.filter(F.col("split") == "test").withColumn("role", F.lit("test"))
    return train.unionByName(test)


def class_subset_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study's images with their roles, written as a table and read back."""
    _, written = write_table(study_dataset(spark, data_dir), "study_images", ["role"])
    return written.select("image_id", "role", "label")


def images_shuffle(spark: SparkSession, data_dir: str, passes: int = 2) -> DataFrame:
    """A seeded permutation of the study's train images, fresh for each pass."""
    train = study_dataset(spark, data_dir).filter(F.col("role") == "train").select("image_id")
    return ops.shuffled_passes(train, passes, SEED)


def images_batches(spark: SparkSession, data_dir: str, passes: int = 2, batch_size: int = 32) -> DataFrame:
    """Full batches of 32 over two shuffled passes, running across the pass boundary."""
    train = study_dataset(spark, data_dir).filter(F.col("role") == "train").select("image_id")
    n = train.count()
    return ops.batches(ops.shuffled_passes(train, passes, SEED), n, batch_size)


def images_prepare_batches(
    spark: SparkSession, data_dir: str, size: int = SIZE, augment: bool = False
) -> DataFrame:
    """Batched training input: shuffled passes, resized to 64 x 64, rescaled,
    flipped per pass when ``augment`` is on.

    The shuffle and batching run on image ids; pixels join in afterwards and
    are resized last, so no large resized image is ever shuffled.
    """
    data = study_dataset(spark, data_dir)
    train = data.filter(F.col("role") == "train")
    n = train.count()
    slots = ops.batches(ops.shuffled_passes(train.select("image_id"), 2, SEED), n, 32)
    joined = slots.join(train.select("image_id", "label", "height", "width", "channels", "pixels"),
                        "image_id")
    resized = ops.resize(joined, size, size, extra=["batch_id", "pos_in_batch", "epoch", "label"])
    scaled = resized.withColumn("pixels", px.rescaled(F.col("pixels")))
    if augment:
        flip = ops.flip_draw(SEED, F.col("epoch"), F.col("image_id"))
        scaled = scaled.withColumn("pixels", F.when(flip, px.flipped()).otherwise(F.col("pixels")))
    return scaled.select("batch_id", "pos_in_batch", "epoch", "image_id", "label", "pixels")


# ---------------------------------------------------------------- training

FEATURE_SIDE = 32  # images are resized to this height and width for the frozen network
HEAD_SIDE = 16  # images are averaged down to this height and width
HEAD_CONFIG = {"learning_rate": 3e-3, "epochs": 60, "dropout": 0.6, "fc1": 256, "size": HEAD_SIDE}


def image_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier head on the study's images, score its test images and log the run.

    The run's config, its metrics per epoch and its test error rate go to a
    lasting run log, partitioned by run.
    """
    classes = [r["class_id"] for r in _subset(spark, data_dir).select("class_id").orderBy("class_id").collect()]
    place = (F.array_position(F.array(*map(F.lit, classes)), F.col("label")) - 1).cast("int")
    resized = ops.resize(study_dataset(spark, data_dir), HEAD_SIDE, HEAD_SIDE, extra=["label", "role"])
    inputs = px.rescaled(F.col("pixels")).cast("array<double>")
    _, rows = write_table(resized.select(F.col("image_id").alias("id"), inputs.alias("inputs"), place.alias("place"), "role"), "head_inputs")
    head = train_head(rows, HEAD_SIDE * HEAD_SIDE * 3, len(classes), HEAD_CONFIG["fc1"], HEAD_CONFIG["dropout"],
                      HEAD_CONFIG["epochs"], HEAD_CONFIG["learning_rate"], SEED)

    scored = rows.withColumn("p", F.when(F.col("role") == "test", class_probabilities(F.col("inputs"), head)))
    hit = F.array_position("p", F.array_max("p")) - 1 == F.col("place")
    result = scored.agg(
        *[F.count_if(F.col("role") == role).alias(f"n_{role}") for role in ("train", "val", "test")],
        F.avg(hit.cast("double")).alias("test_accuracy"), log_loss_expr(F.col("place"), F.col("p")).alias("test_log_loss"),
    ).withColumn("test_error_rate", F.bround((1 - F.col("test_accuracy")) * 100, 2)).select(
        "n_train", "n_val", "n_test", "test_accuracy", "test_error_rate", "test_log_loss")
    _, result = write_table(result, "head_scores")
    _log_run(spark, lasting_dir(spark, "training_log", data_dir), head.history, result.first()["test_error_rate"])
    return result


def _frozen_features(spark: SparkSession, data_dir: str, images: DataFrame, size: int = FEATURE_SIDE) -> DataFrame:
    """The images' ``label``, ``role`` and feature map, written as a table and read back."""
    resized = ops.resize(images, size, size, extra=["label", "role"])
    network = FrozenNetwork.read(read_table(spark, data_dir, "frozen_filters"))  # a fixed, small table
    scaled = resized.withColumn("pixels", px.rescaled(F.col("pixels")))
    return write_table(feature_maps(scaled, network, size, ["label", "role"]), "image_features")[1]


def _scored_test_images(features: DataFrame, classes: list[int]) -> DataFrame:
    """Train a head on the means per channel and give each test image's ``label`` and class probabilities ``p``.

    Without train images no test image is scored.
    """
    place = (F.array_position(F.lit(classes), F.col("label")) - 1).cast("int").alias("place")
    _, pooled = write_table(features.select(
        F.col("image_id").alias("id"), "label", "role", place, mean_per_channel(F.col("features"), F.col("channels")).alias("means")), "pooled_features")
    each = pooled.where("role = 'train'").select(F.posexplode("means").alias("channel", "v")).groupBy("channel").agg(
        F.avg("v").alias("mean"), F.stddev_pop("v").alias("spread")).orderBy("channel").collect()  # one row per channel
    if not each:
        return pooled.where("false").select("label", F.col("means").alias("p"))
    mean, spread = F.lit([r["mean"] for r in each]), F.lit([r["spread"] or 1.0 for r in each])
    inputs = F.transform("means", lambda v, i: (v - mean[i]) / spread[i]).alias("inputs")
    _, rows = write_table(pooled.select("id", "label", "role", "place", inputs), "head_inputs")
    head = train_head(rows, len(each), len(classes), 256, dropout=0.2, passes=60, rate=0.01, seed=SEED)
    return rows.where("role = 'test'").select("label", class_probabilities(F.col("inputs"), head).alias("p"))


def extract_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature map per study image from the frozen network."""
    return _frozen_features(spark, data_dir, study_dataset(spark, data_dir))


def image_class_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of each class of the subset after a classifier head has learned from frozen features.

    One row per class, also for those without images: how many of its test images are
    recognised, how many test images are taken for it, and which class its own are most often taken for.
    """
    classes = [r["class_id"] for r in _subset(spark, data_dir).select("class_id").distinct().orderBy("class_id").collect()]
    scored = _scored_test_images(extract_features(spark, data_dir), classes)
    guess = F.lit(classes)[(F.array_position("p", F.array_max("p")) - 1).cast("int")]
    names = label_dictionary(spark, data_dir).withColumnRenamed("class_id", "label")
    return class_errors(scored.select("label", guess.alias("guess")),
                        spark.createDataFrame([(c,) for c in classes], "label int").join(names, "label", "left"))


def subset_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the class subsets of each size by how often one classifier errs on their test images.

    The classifier learns all classes from frozen features; for a subset it chooses among the subset's classes.
    """
    images = ops.validation_report(_images(spark, data_dir)).where("valid and channels = 3")
    kept = ops.without_reuploads(images).withColumn("role", F.col("split"))
    scored = _scored_test_images(_frozen_features(spark, data_dir, kept), list(range(NUM_LABELS)))
    # The published subsets are a fixed table of 800 lines.
    subsets = class_sets(read_table(spark, data_dir, "class_subsets")).collect()
    counts = count_hits_within(scored, [sorted(r["classes"]) for r in subsets])
    rows = [(r["num_classes"], r["subset_id"], int(n), int(hits)) for r, (n, hits) in zip(subsets, counts)]
    error = F.when(F.col("n_test") > 0, 100 * (1 - F.col("n_correct") / F.col("n_test")))
    by_error = Window.partitionBy("num_classes").orderBy(F.desc_nulls_last("error_rate"), "subset_id")
    return spark.createDataFrame(rows, "num_classes int, subset_id int, n_test long, n_correct long").withColumn(
        "error_rate", error).withColumn("rank", F.row_number().over(by_error).cast("int"))


def _log_run(spark: SparkSession, path: str, history: list[dict[str, float]], error_rate: float | None) -> None:
    """Add one training run to the run log below ``path``."""
    now = datetime.now(timezone.utc)
    run_id = int(now.timestamp() * 1_000_000)
    logged = [(run_id, epoch, epoch, name, float(value), now) for epoch, measured in enumerate(history) for name, value in measured.items()]
    if error_rate is not None:
        logged.append((run_id, None, len(history), "test_error_rate", float(error_rate), now))
    metrics = spark.createDataFrame(logged, "run_id long, epoch int, step long, metric string, value double, logged_at timestamp")
    config = F.struct(*[F.lit(HEAD_CONFIG.get(name)).cast(kind).alias(name) for name, kind in CONFIG_FIELDS])
    run = spark.createDataFrame([(run_id, "image-head", None)], "run_id long, project string, sweep_id string").withColumn("config", config)
    write_run_log(metrics, run, path)
