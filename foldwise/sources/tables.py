"""Reading the study tables.

Every table is one Parquet dataset under a data folder, named after the
table.  Reads are lazy: Catalyst prunes columns and pushes filters into the
Parquet scan, so a query that touches two columns reads two columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Airfoil measures in stored order; the last one is the target.
AIRFOIL_FEATURES = ["freq", "angle", "length", "velocity", "thickness"]
AIRFOIL_TARGET = "pressure"
AIRFOIL_MEASURES = AIRFOIL_FEATURES + [AIRFOIL_TARGET]

# Naval measures in stored order: 16 sensors, then the two decay targets.
NAVAL_MEASURES = [
    "lever_position", "ship_speed", "gt_shaft", "gt_rate", "gg_rate",
    "sp_torque", "pp_torque", "hpt_temp", "gt_c_i_temp", "gt_c_o_temp",
    "hpt_pressure", "gt_c_i_pressure", "gt_c_o_pressure",
    "gt_exhaust_pressure", "turbine_inj_control", "fuel_flow",
    "gt_c_decay", "gt_t_decay",
]
NAVAL_TARGETS = ["gt_c_decay", "gt_t_decay"]
# Sensors that hold one value in the described plant and carry no signal.
NAVAL_CONSTANT = ["gt_c_i_temp", "gt_c_i_pressure"]
NAVAL_KEPT = [c for c in NAVAL_MEASURES if c not in NAVAL_CONSTANT]
NAVAL_FEATURES = [c for c in NAVAL_KEPT if c not in NAVAL_TARGETS]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
