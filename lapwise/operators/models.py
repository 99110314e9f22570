"""Ridge lap-delta models fitted per group (series-season, or backtest fold) in one pass.

Missing numeric inputs take the training median and missing categorical inputs
the training mode; categoricals become one indicator per training level, and
levels unseen in training score as all zeros. The ridge fit aggregates the
normal equations X'X and X'y for every group at once with ordinary Spark
aggregates - map-side combined, so a hot group costs no more than a cold one -
and then solves each group's small system, whose size depends on the number of
features, never on the number of laps.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapwise.keys import LAP, SEASON

NUMERIC_INPUTS = [
    "lap_number", "stint", "tyre_life", "round_number",
    "air_temp", "track_temp", "humidity", "wind_speed", "wind_direction",
]
CATEGORICAL_INPUTS = ["compound", "driver", "team", "track_status", "event_name"]
TARGET = "lap_delta_s"
INTERCEPT = "intercept"
RIDGE_ALPHA = 1.0
TRAIN_ROUNDS = list(range(1, 17))
TEST_ROUNDS = list(range(17, 25))

# The dense block: numeric inputs and the intercept.
DENSE = NUMERIC_INPUTS + [INTERCEPT]


def training_laps(features: DataFrame, train_rounds=TRAIN_ROUNDS) -> DataFrame:
    """Clean feature laps of the training rounds."""
    return features.filter(
        ~F.col("is_pit_lap") & ~F.col("is_safety_car") & F.col("round_number").isin(list(train_rounds))
    )


def test_laps(features: DataFrame, test_rounds=TEST_ROUNDS) -> DataFrame:
    return features.filter(
        ~F.col("is_pit_lap") & ~F.col("is_safety_car") & F.col("round_number").isin(list(test_rounds))
    )


# Fill values and levels ------------------------------------------------------

def fill_table(train: DataFrame, group: list[str]) -> DataFrame:
    """One row per group: exact median of each numeric input, mode of each categorical.

    Mode ties go to the smallest value in code-point order.
    """
    aggs = [F.median(F.col(c).cast("double")).alias(f"fill_{c}") for c in NUMERIC_INPUTS]
    aggs += [F.mode(c, True).alias(f"fill_{c}") for c in CATEGORICAL_INPUTS]
    return train.groupBy(*group).agg(*aggs)


def approx_fill_table(train: DataFrame, group: list[str], relative_rank_error: float = 0.001) -> DataFrame:
    """Approximate numeric medians for table-wide imputation at scale."""
    accuracy = int(round(2.0 / relative_rank_error))
    aggs = [F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(f"fill_{c}") for c in NUMERIC_INPUTS]
    return train.groupBy(*group).agg(*aggs)


def fill_values_long(fills: DataFrame, group: list[str]) -> DataFrame:
    """Fill values as rows: (group, input, numeric_fill, text_fill)."""
    rows = [
        F.struct(F.lit(c).alias("input"), F.col(f"fill_{c}").alias("numeric_fill"),
                 F.lit(None).cast("string").alias("text_fill"))
        for c in NUMERIC_INPUTS
    ] + [
        F.struct(F.lit(c).alias("input"), F.lit(None).cast("double").alias("numeric_fill"),
                 F.col(f"fill_{c}").alias("text_fill"))
        for c in CATEGORICAL_INPUTS
    ]
    return fills.select(*group, F.explode(F.array(*rows)).alias("_r")).select(*group, "_r.*")


def filled(df: DataFrame, fills: DataFrame, group: list[str]) -> DataFrame:
    """Inputs with nulls replaced by the group's fill values (numerics as double; 0 if no value)."""
    j = df.join(fills, group, "inner")
    cols = []
    for c in NUMERIC_INPUTS:
        cols.append(F.coalesce(F.col(c).cast("double"), F.col(f"fill_{c}"), F.lit(0.0)).alias(f"x_{c}"))
    for c in CATEGORICAL_INPUTS:
        cols.append(F.coalesce(F.col(c), F.col(f"fill_{c}")).alias(f"x_{c}"))
    return j.select("*", *cols).drop(*[f"fill_{c}" for c in NUMERIC_INPUTS + CATEGORICAL_INPUTS])


def category_levels(train_filled: DataFrame, group: list[str]) -> DataFrame:
    """Levels of each categorical input seen in training, with their code-point rank."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("input"), F.col(f"x_{c}").alias("level")) for c in CATEGORICAL_INPUTS
    ]))
    levels = train_filled.select(*group, pairs.alias("_p")).select(*group, "_p.*").filter(F.col("level").isNotNull())
    distinct = levels.groupBy(*group, "input", "level").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group, "input").orderBy("level")
    return distinct.select(*group, "input", "level", (F.row_number().over(w) - 1).alias("position"))


# Normal equations -------------------------------------------------------------

def _dense_value(c: str) -> Column:
    return F.lit(1.0) if c == INTERCEPT else F.col(f"x_{c}")


def _indicator(c: str) -> Column:
    return F.concat(F.lit(f"{c}="), F.col(f"x_{c}"))


def gram_entries(train_filled: DataFrame, group: list[str], target: str = TARGET) -> DataFrame:
    """X'X and X'y of every group as rows (group, row, col, value); col 'y' holds X'y.

    Three blocks keep the rows small: dense-dense sums are plain aggregate
    columns; dense-indicator sums group by each input's level; indicator pairs
    of two different inputs are counted per level pair. Indicators of one input
    never meet, so no other entries exist.
    """
    y = F.col(target)
    # Dense x dense and dense x y.
    dense_aggs = []
    dense_cells = []
    for i, a in enumerate(DENSE):
        for b in DENSE[i:]:
            name = f"_d_{a}__{b}"
            dense_aggs.append(F.sum(_dense_value(a) * _dense_value(b)).alias(name))
            dense_cells.append((a, b, name))
        name = f"_d_{a}__y"
        dense_aggs.append(F.sum(_dense_value(a) * y).alias(name))
        dense_cells.append((a, "y", name))
    dense = train_filled.groupBy(*group).agg(*dense_aggs)
    dense_long = dense.select(*group, F.explode(F.array(*[
        F.struct(F.lit(a).alias("row"), F.lit(b).alias("col"), F.col(n).alias("value")) for a, b, n in dense_cells
    ])).alias("_e")).select(*group, "_e.*")

    # Indicator x dense, indicator x indicator of the same level, and indicator x y.
    ind = train_filled.select(
        *group, *[f"x_{c}" for c in NUMERIC_INPUTS], y.alias("_y"),
        F.explode(F.array(*[_indicator(c) for c in CATEGORICAL_INPUTS])).alias("_lvl"),
    ).filter(F.col("_lvl").isNotNull())
    ind_aggs = [F.sum(_dense_value(a)).alias(f"_i_{a}") for a in DENSE] + [F.sum("_y").alias("_i_y")]
    ind_sum = ind.groupBy(*group, "_lvl").agg(*ind_aggs)
    ind_cells = [F.struct(F.lit(a).alias("col"), F.col(f"_i_{a}").alias("value")) for a in DENSE]
    ind_cells += [
        F.struct(F.col("_lvl").alias("col"), F.col(f"_i_{INTERCEPT}").alias("value")),
        F.struct(F.lit("y").alias("col"), F.col("_i_y").alias("value")),
    ]
    ind_long = ind_sum.select(*group, F.col("_lvl").alias("row"), F.explode(F.array(*ind_cells)).alias("_e")).select(
        *group, "row", "_e.*")

    # Indicator pairs of two different inputs.
    pair_list = [
        F.struct(_indicator(a).alias("row"), _indicator(b).alias("col")) for a, b in combinations(CATEGORICAL_INPUTS, 2)
    ]
    pairs = train_filled.select(*group, F.explode(F.array(*pair_list)).alias("_p")).select(*group, "_p.*").filter(
        F.col("row").isNotNull() & F.col("col").isNotNull())
    pair_long = pairs.groupBy(*group, "row", "col").agg(F.count(F.lit(1)).cast("double").alias("value"))
    return dense_long.unionByName(ind_long).unionByName(pair_long)


WEIGHT_FIELDS = [T.StructField("feature", T.StringType()), T.StructField("weight", T.DoubleType())]


def _system(pdf: pd.DataFrame, alpha: float):
    """Symmetric (A + alpha D) and X'y of one group from its entries."""
    mat = pdf[pdf["col"] != "y"]
    rhs = pdf[pdf["col"] == "y"]
    names = sorted(set(mat["row"]) | set(mat["col"]))
    dense_first = [n for n in DENSE if n in names] + [n for n in names if n not in DENSE]
    index = {n: i for i, n in enumerate(dense_first)}
    p = len(dense_first)
    rows = mat["row"].map(index).to_numpy()
    cols = mat["col"].map(index).to_numpy()
    vals = mat["value"].to_numpy(dtype=float)
    off = rows != cols
    r = np.concatenate([rows, cols[off]])
    c = np.concatenate([cols, rows[off]])
    v = np.concatenate([vals, vals[off]])
    penalty = np.array([0.0 if n == INTERCEPT else alpha for n in dense_first])
    b = np.zeros(p)
    b[rhs["row"].map(index).to_numpy()] = rhs["value"].to_numpy(dtype=float)
    return dense_first, r, c, v, penalty, b


def solve_direct(pdf: pd.DataFrame, alpha: float) -> pd.DataFrame:
    names, r, c, v, penalty, b = _system(pdf, alpha)
    a = np.zeros((len(names), len(names)))
    np.add.at(a, (r, c), v)
    a[np.diag_indices_from(a)] += penalty
    w = np.linalg.solve(a, b)
    return pd.DataFrame({"feature": names, "weight": w})


def solve_iterative(pdf: pd.DataFrame, alpha: float, rtol: float = 1e-13, max_iter: int | None = None) -> pd.DataFrame:
    """Jacobi-preconditioned conjugate gradients on the sparse system; never forms a dense matrix."""
    names, r, c, v, penalty, b = _system(pdf, alpha)
    p = len(names)
    diag = np.zeros(p)
    on = r == c
    np.add.at(diag, r[on], v[on])
    diag += penalty
    scale = 1.0 / np.sqrt(np.where(diag > 0, diag, 1.0))

    def matvec(x):
        out = np.zeros(p)
        np.add.at(out, r, v * x[c])
        return out + penalty * x

    # Solve the symmetrically scaled system S A S z = S b, then w = S z.
    def op(z):
        return scale * matvec(scale * z)

    rhs = scale * b
    z = np.zeros(p)
    res = rhs - op(z)
    d = res.copy()
    rs = res @ res
    norm_b = np.sqrt(rhs @ rhs) or 1.0
    for _ in range(max_iter or 20 * p + 100):
        if np.sqrt(rs) <= rtol * norm_b:
            break
        ad = op(d)
        step = rs / (d @ ad)
        z += step * d
        res -= step * ad
        rs_new = res @ res
        d = res + (rs_new / rs) * d
        rs = rs_new
    if not np.sqrt(rs) <= rtol * norm_b:
        raise ValueError(f"the ridge system did not converge to a relative residual of {rtol}")
    return pd.DataFrame({"feature": names, "weight": scale * z})


def ridge_weights(entries: DataFrame, group: list[str], alpha: float = RIDGE_ALPHA, iterative: bool = False) -> DataFrame:
    """Solve each group's ridge system (intercept unpenalised); one row per weight."""
    schema = T.StructType([entries.schema[g] for g in group] + WEIGHT_FIELDS)
    solver = solve_iterative if iterative else solve_direct

    def solve(keys: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        out = solver(pdf, alpha)
        for name, value in zip(group, keys):
            out.insert(len(out.columns) - 2, name, value)
        return out[[*group, "feature", "weight"]]

    return entries.groupBy(*group).applyInPandas(solve, schema)


class RidgeModel:
    """Fitted fill values and weights per group, with a scorer.

    ``table`` holds one row per group: the fill values, the dense weights as
    columns and one level-to-weight map per categorical input, so scoring is one
    join on the group key followed by column arithmetic.
    """

    def __init__(self, group: list[str], fills: DataFrame, weights: DataFrame):
        self.group = group
        self.fills = fills
        self.weights = weights

    @property
    def table(self) -> DataFrame:
        w = self.weights
        dense = w.filter(F.col("feature").isin(DENSE)).groupBy(*self.group).pivot("feature", DENSE).agg(
            F.first("weight"))
        dense = dense.select(*self.group, *[F.coalesce(F.col(n), F.lit(0.0)).alias(f"w_{n}") for n in DENSE])
        ind = w.filter(~F.col("feature").isin(DENSE)).select(
            *self.group,
            F.split_part(F.col("feature"), F.lit("="), F.lit(1)).alias("_input"),
            F.expr("substr(feature, instr(feature, '=') + 1)").alias("_level"),
            "weight",
        )
        maps = ind.groupBy(*self.group).agg(*[
            F.map_from_entries(F.collect_list(F.when(F.col("_input") == c, F.struct("_level", "weight")))).alias(
                f"m_{c}")
            for c in CATEGORICAL_INPUTS
        ])
        return self.fills.join(dense, self.group, "inner").join(maps, self.group, "left")

    def score(self, df: DataFrame, table: DataFrame | None = None, out: str = "pred_delta") -> DataFrame:
        """Add the model output for each row whose group has a model (others drop out)."""
        table = table if table is not None else self.table
        j = df.join(table, self.group, "inner")
        total = F.col(f"w_{INTERCEPT}")
        for c in NUMERIC_INPUTS:
            x = F.coalesce(F.col(c).cast("double"), F.col(f"fill_{c}"), F.lit(0.0))
            total = total + F.col(f"w_{c}") * x
        for c in CATEGORICAL_INPUTS:
            level = F.coalesce(F.col(c), F.col(f"fill_{c}"))
            total = total + F.coalesce(F.try_element_at(F.col(f"m_{c}"), level), F.lit(0.0))
        drop = [f"fill_{c}" for c in NUMERIC_INPUTS + CATEGORICAL_INPUTS] + [f"w_{n}" for n in DENSE]
        drop += [f"m_{c}" for c in CATEGORICAL_INPUTS]
        return j.withColumn(out, total).drop(*drop)


def fit_ridge(train: DataFrame, group: list[str] = SEASON, alpha: float = RIDGE_ALPHA,
              iterative: bool = False, target: str = TARGET) -> RidgeModel:
    """Fit one ridge model per group of ``train``; lazily planned, nothing reaches the driver."""
    fills = fill_table(train, group)
    train_filled = filled(train, fills, group)
    entries = gram_entries(train_filled, group, target)
    weights = ridge_weights(entries, group, alpha, iterative)
    return RidgeModel(group, fills, weights)


def materialise(model: RidgeModel) -> RidgeModel:
    """Cut the model's lineage: fills and weights are checkpointed to the shared folder."""
    from lapwise.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(model.fills.sparkSession)
    return RidgeModel(model.group, model.fills.checkpoint(), model.weights.checkpoint())


def save_ridge(model: RidgeModel, path: str) -> None:
    """Store a ridge model as Parquet: fill values (which also fix the groups) and weights."""
    model.fills.write.mode("overwrite").parquet(f"{path}/fills")
    model.weights.write.mode("overwrite").parquet(f"{path}/weights")


def load_ridge(spark, path: str, group: list[str] = SEASON) -> RidgeModel:
    """A stored ridge model, ready to score."""
    return RidgeModel(group, spark.read.parquet(f"{path}/fills"), spark.read.parquet(f"{path}/weights"))


def predict(model: RidgeModel, laps: DataFrame, name: str = "ridge") -> DataFrame:
    """Predicted lap time (model output + race median) and residual = prediction - actual."""
    scored = model.score(laps)
    return (
        scored.withColumn("model", F.lit(name))
        .withColumn("pred", F.col("pred_delta") + F.col("race_median_s"))
        .withColumn("residual", F.col("pred") - F.col("lap_time_s"))
    )


PREDICTION_COLUMNS = LAP + ["model", "compound", "stint", "lap_time_s", "race_median_s", "pred", "residual"]
