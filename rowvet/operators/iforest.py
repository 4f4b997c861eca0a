"""Isolation Forest (Liu, Ting and Zhou, "Isolation Forest", ICDM 2008) on Spark.

Fitting never collects training rows.  One pass keeps a pool of the
``trees * psi`` rows with the smallest identity hash (a filter narrows the
candidates first, so the final top-k merge stays small).  The pool, at most
``trees * psi`` feature vectors whatever the data size, is broadcast; trees grow
on executors (``mapInPandas`` over tree ids), each drawing its ``psi`` rows
without replacement from the pool with a generator seeded by (seed, tree).  Only
the forest (at most ``2^(depth+1) - 1`` nodes per tree) comes back; it is
broadcast for scoring, a vectorised ``pandas_udf`` walking all trees level by
level over Arrow batches.

Draws depend only on the seed and row identity, so refitting the same rows gives
the same forest whatever the partitioning.
"""

from __future__ import annotations

import hashlib
import math
import sys
from datetime import datetime, timezone
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowvet.functions.draws import uniform
from rowvet.operators.quantiles import approx_quantile, exact_quantile
from rowvet.session import has_files

# Tree growing and scoring run in Python workers; ship this module's code with the
# task so executors need only numpy and pandas installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EULER_GAMMA = float(np.euler_gamma)
VERSION_PREFIX = "version="

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree_id", T.IntegerType()),
        T.StructField("node_id", T.IntegerType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("split", T.DoubleType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("size", T.LongType()),
    ]
)

METADATA_SCHEMA = T.StructType(
    [
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("sample_size", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("seed", T.LongType()),
        T.StructField("version", T.StringType()),
        T.StructField("n_trees", T.IntegerType()),
        T.StructField("contamination", T.DoubleType()),
    ]
)


def average_path_length(m) -> np.ndarray:
    """c(m): mean path length of an unsuccessful search in a binary search tree of m rows."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    out[m == 2] = 1.0
    big = m > 2
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    return out


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (c != F.lit(float("inf"))) & (c != F.lit(float("-inf")))


def grow_tree(X: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Grow one isolation tree; returns (node_id, feature, split, depth, size) in heap order.

    A node splits at a value uniform between its smallest and largest value of a
    feature drawn among those that vary; it is a leaf at ``max_depth``, with one
    row or fewer, or when all rows are equal.  Children of node i are 2i+1
    (values below the split) and 2i+2.
    """
    nodes = []
    queue = deque([(0, np.arange(len(X)), 0)])
    while queue:
        nid, idx, depth = queue.popleft()
        size = len(idx)
        if depth >= max_depth or size <= 1:
            nodes.append((nid, 0, None, depth, size))
            continue
        sub = X[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        varying = np.flatnonzero(hi > lo)
        if len(varying) == 0:
            nodes.append((nid, 0, None, depth, size))
            continue
        f = int(varying[rng.integers(len(varying))])
        split = float(rng.uniform(lo[f], hi[f]))
        below = sub[:, f] < split
        nodes.append((nid, f, split, depth, size))
        queue.append((2 * nid + 1, idx[below], depth + 1))
        queue.append((2 * nid + 2, idx[~below], depth + 1))
    return nodes


def _forest_grower(features: Sequence[str], seed: int, max_depth: int, psi: int, pool_bc):
    """Grow the trees named in each input batch; each draws ``psi`` pool rows without replacement."""

    def grow(batches):
        pool = pool_bc.value
        for pdf in batches:
            frames = []
            for tree_id in pdf["tree_id"].tolist():
                rng = np.random.default_rng([int(seed), int(tree_id)])
                pick = np.sort(rng.choice(len(pool), size=psi, replace=False))
                X = pool[pick]
                X = X[np.lexsort(X.T[::-1])]
                rows = grow_tree(X, rng, max_depth)
                out = pd.DataFrame(rows, columns=["node_id", "feature", "split", "depth", "size"])
                out.insert(0, "tree_id", int(tree_id))
                frames.append(out)
            if frames:
                yield pd.concat(frames, ignore_index=True).astype(
                    {"tree_id": "int32", "node_id": "int32", "feature": "int32", "depth": "int32", "size": "int64"}
                )

    return grow


@dataclass
class IsolationForestModel:
    """A fitted forest: the node table plus the cut above which a score is an outlier."""

    nodes: pd.DataFrame
    features: list[str]
    sample_size: int
    seed: int
    n_trees: int
    contamination: float = 0.05
    threshold: float | None = None
    version: str = ""
    _arrays: dict = field(default=None, repr=False)

    @property
    def max_depth(self) -> int:
        return int(self.nodes["depth"].max()) if len(self.nodes) else 0

    def arrays(self) -> dict:
        """Dense per-tree heap arrays: split feature, split value (NaN at leaves), leaf path length."""
        if self._arrays is None:
            width = 2 ** (self.max_depth + 1) - 1
            feat = np.zeros((self.n_trees, width), dtype=np.int64)
            split = np.full((self.n_trees, width), np.nan)
            value = np.zeros((self.n_trees, width))
            t = self.nodes["tree_id"].to_numpy()
            i = self.nodes["node_id"].to_numpy()
            s = self.nodes["split"].to_numpy(dtype=float, na_value=np.nan)
            leaf = np.isnan(s)
            feat[t, i] = self.nodes["feature"].to_numpy()
            split[t, i] = s
            depth = self.nodes["depth"].to_numpy(dtype=float)
            value[t[leaf], i[leaf]] = depth[leaf] + average_path_length(self.nodes["size"].to_numpy()[leaf])
            norm = float(average_path_length([self.sample_size])[0])
            self._arrays = {"feat": feat, "split": split, "value": value, "depth": self.max_depth, "norm": norm}
            if len(self.features) == 1:
                # The score changes at split values only, so one score per stretch between them will do.
                breaks = np.unique(s[~leaf])
                inside = np.concatenate([[-np.inf], breaks])
                self._arrays |= {"scores": _walk_trees(self._arrays, inside[:, None]), "breaks": breaks}
        return self._arrays

    def score_numpy(self, X: np.ndarray) -> np.ndarray:
        """Scores ``2^(-mean path / c(psi))`` for rows of ``X``; NaN where a feature is missing."""
        return _score_arrays(self.arrays(), X)

    def score_column(self, spark: SparkSession, cols: Sequence[Column] | None = None) -> Column:
        cols = list(cols) if cols is not None else [F.col(c) for c in self.features]
        bc = spark.sparkContext.broadcast(self.arrays())

        @F.pandas_udf(T.DoubleType())
        def score(*series: pd.Series) -> pd.Series:
            X = np.column_stack([s.to_numpy(dtype=float, na_value=np.nan) for s in series])
            return pd.Series(_score_arrays(bc.value, X))

        return score(*[c.cast("double") for c in cols])

    def transform(self, df: DataFrame, score_col: str = "score", flag_col: str = "ml_flag") -> DataFrame:
        """Add the score (null for a null or NaN feature) and the outlier flag (strictly above the cut)."""
        if self.threshold is None:
            raise ValueError("the model has no threshold")
        scored = df.withColumn(score_col, self.score_column(df.sparkSession))
        return scored.withColumn(flag_col, F.coalesce(F.col(score_col) > F.lit(self.threshold), F.lit(False)))

    def node_table(self, spark: SparkSession) -> DataFrame:
        """The forest as a DataFrame, one row per node; ``split`` is null at a leaf."""
        nodes = spark.createDataFrame(self.nodes, NODE_SCHEMA)
        return nodes.withColumn("split", F.when(~F.isnan("split"), F.col("split")))

    def save(self, spark: SparkSession, path: str) -> str:
        """Write the node table and a one-row metadata table in a new version folder
        under ``path`` and return that folder.  Earlier versions are kept; loading
        ``path`` picks the newest.  The metadata is written last, so a version
        without it is incomplete and never loaded."""
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
        folder = f"{path.rstrip('/')}/{VERSION_PREFIX}{stamp}-{self.version}"
        self.node_table(spark).coalesce(1).write.parquet(f"{folder}/nodes")
        meta = spark.createDataFrame(
            [(self.features, self.sample_size, self.threshold, self.seed, self.version, self.n_trees, self.contamination)],
            METADATA_SCHEMA,
        )
        meta.coalesce(1).write.parquet(f"{folder}/metadata")
        return folder

    @staticmethod
    def latest_folder(spark: SparkSession, path: str) -> str | None:
        """The newest complete version folder under ``path`` (or ``path`` itself if it is one)."""
        if has_files(spark, f"{path}/metadata") and has_files(spark, f"{path}/nodes"):
            return path
        jvm = spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(path)
        fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return None
        names = sorted(
            (st.getPath().getName() for st in fs.listStatus(root) if st.getPath().getName().startswith(VERSION_PREFIX)),
            reverse=True,
        )
        for name in names:
            folder = f"{path.rstrip('/')}/{name}"
            if has_files(spark, f"{folder}/metadata") and has_files(spark, f"{folder}/nodes"):
                return folder
        return None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "IsolationForestModel":
        """Read the newest saved model under ``path``; no model there is an error, never an empty model."""
        folder = cls.latest_folder(spark, path)
        if folder is None:
            raise FileNotFoundError(f"no saved isolation forest at {path}")
        meta = spark.read.schema(METADATA_SCHEMA).parquet(f"{folder}/metadata").first()
        nodes = spark.read.schema(NODE_SCHEMA).parquet(f"{folder}/nodes").toPandas()
        nodes = nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True)
        return cls(nodes, list(meta["features"]), int(meta["sample_size"]), int(meta["seed"]), int(meta["n_trees"]),
                   float(meta["contamination"]), meta["threshold"], meta["version"])

    @classmethod
    def saved_version(cls, spark: SparkSession, path: str) -> str | None:
        """The newest saved version folder under ``path``, or None without a model."""
        return cls.latest_folder(spark, path)


def _score_arrays(a: dict, X: np.ndarray) -> np.ndarray:
    if "breaks" not in a:
        return _walk_trees(a, X)
    x = X[:, 0]
    return np.where(np.isnan(x), np.nan, a["scores"][np.searchsorted(a["breaks"], x, side="right")])


def _walk_trees(a: dict, X: np.ndarray) -> np.ndarray:
    n = len(X)
    if n == 0:
        return np.zeros(0)
    feat, split, value = a["feat"], a["split"], a["value"]
    trees = np.arange(feat.shape[0])[:, None]
    idx = np.zeros((feat.shape[0], n), dtype=np.int64)
    Xt = X.T
    cols = np.arange(n)[None, :]
    for _ in range(a["depth"]):
        s = split[trees, idx]
        internal = ~np.isnan(s)
        x = Xt[feat[trees, idx], cols]
        nxt = np.where(x < s, 2 * idx + 1, 2 * idx + 2)
        idx = np.where(internal, nxt, idx)
    path = value[trees, idx].mean(axis=0)
    out = np.power(2.0, -path / a["norm"]) if a["norm"] > 0 else np.ones(n)
    out[np.isnan(X).any(axis=1)] = np.nan
    return out


@dataclass
class IsolationForest:
    """Estimator: ``IsolationForest(features=["amount"]).fit(df)`` returns a model with its cut."""

    features: Sequence[str] = ("amount",)
    n_trees: int = 100
    sample_size: int = 256
    contamination: float = 0.05
    seed: int = 42
    identity: Sequence[str] | None = None
    exact_threshold: bool = True

    def training_rows(self, df: DataFrame) -> DataFrame:
        """Rows whose features are all present and finite, with their identity columns."""
        ident = list(self.identity or df.columns)
        keep = F.lit(True)
        for f in self.features:
            keep = keep & _finite(F.col(f).cast("double"))
        cols = list(dict.fromkeys([*ident, *self.features]))
        return df.select(*cols).where(keep)

    def fit(self, df: DataFrame) -> IsolationForestModel:
        spark = df.sparkSession
        ident = list(self.identity or df.columns)
        train = self.training_rows(df).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            n = train.count()
            if n < 2:
                raise ValueError(f"an isolation forest needs at least two training rows, got {n}")
            psi = min(self.sample_size, n)
            max_depth = int(math.ceil(math.log2(psi)))
            pool = self._pool(train, ident, n, min(n, self.n_trees * psi))
            values = pool.orderBy("__u").select(*self.features).toPandas().to_numpy(dtype=float)
            pool.unpersist()
            pool_bc = spark.sparkContext.broadcast(values)
            grower = _forest_grower(list(self.features), self.seed, max_depth, psi, pool_bc)
            trees = spark.range(self.n_trees).select(F.col("id").cast("int").alias("tree_id"))
            trees = trees.repartition(min(self.n_trees, spark.sparkContext.defaultParallelism), "tree_id")
            nodes = (
                trees.mapInPandas(grower, NODE_SCHEMA).toPandas()
                .sort_values(["tree_id", "node_id"]).reset_index(drop=True)
            )
            model = IsolationForestModel(nodes, list(self.features), psi, self.seed, self.n_trees, self.contamination)
            scored = train.withColumn("score", model.score_column(spark))
            q = 1.0 - self.contamination
            model.threshold = exact_quantile(scored, "score", q) if self.exact_threshold else approx_quantile(scored, "score", q)
            digest = hashlib.sha1(pd.util.hash_pandas_object(nodes, index=False).values.tobytes())
            digest.update(repr(model.threshold).encode())
            model.version = digest.hexdigest()[:16]
            return model
        finally:
            train.unpersist()

    def _pool(self, train: DataFrame, ident: list[str], n: int, k: int) -> DataFrame:
        """The ``k`` training rows with the smallest identity hash."""
        u = uniform(self.seed, "pool", *ident, *self.features)
        keyed = train.select(*self.features, u.alias("__u"))
        if k >= n:
            return keyed.persist(StorageLevel.MEMORY_AND_DISK)
        cut = min(1.0, (k + 10.0 * math.sqrt(k) + 100.0) / n)
        pool = keyed.where(F.col("__u") < F.lit(cut)).orderBy("__u", *self.features).limit(k)
        pool = pool.persist(StorageLevel.MEMORY_AND_DISK)
        if pool.count() < k:
            pool.unpersist()
            pool = keyed.orderBy("__u", *self.features).limit(k).persist(StorageLevel.MEMORY_AND_DISK)
        return pool


def flagged_share(scored: DataFrame, threshold: float, score_col: str = "score") -> DataFrame:
    """One row: the threshold and the share of rows scoring strictly above it."""
    return scored.agg(
        F.lit(threshold).cast("double").alias("threshold"),
        (F.count_if(F.col(score_col) > F.lit(threshold)) / F.count(F.lit(1))).cast("double").alias("flagged_share"),
    )


def anomalous_ids(scored: DataFrame, key: str = "transaction_id", batch: str = "batch_id",
                  flag_col: str = "ml_flag") -> DataFrame:
    """Distinct ``(batch, key)`` pairs with at least one flagged record; null keys excluded."""
    return scored.where(F.col(flag_col) & F.col(key).isNotNull()).select(batch, key).distinct()


def flag_anomalous_keys(
    df: DataFrame,
    model: IsolationForestModel,
    key: str = "transaction_id",
    batch: str = "batch_id",
    identity: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``score``, ``ml_flag`` and ``ml_anomaly``: the record shares a non-null key with an
    outlier of its batch.  Null keys never match and are spread by a salt."""
    from rowvet.operators.duplicates import _JK, _SALT, with_join_key

    scored = model.transform(df)
    hits = anomalous_ids(scored, key, batch).withColumnRenamed(key, _JK).withColumn(_SALT, F.lit(0))
    hits = hits.withColumn("__hit", F.lit(True))
    left = with_join_key(scored, key, identity)
    joined = left.join(hits, [batch, _JK, _SALT], "left")
    return joined.withColumn("ml_anomaly", F.coalesce(F.col("__hit"), F.lit(False))).drop(_JK, _SALT, "__hit")
