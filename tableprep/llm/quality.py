"""Document quality by co-training two views.

One classifier sees a document's text, the other its metadata (source,
language, length).  Both start from labelled documents.  In each round they
mark all unlabelled documents, and everything one view is sure of becomes
training data for the other.  At the end the two scores are calibrated
together on labelled documents that took no part in the training, which also
gives each view the weight it has earned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.session import cut_lineage

TEXT_PARTS = ["words", "variety", "word_length", "symbols", "capitals", "digits", "repeats"]
TEXT_VIEW, META_VIEW = "__text_view", "__meta_view"


def text_parts(text: Column) -> Column:
    """What the text view sees, as a struct of doubles; zeros without words."""
    body = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(body, r"\s+"), lambda w: w != "")
    return F.transform(F.array(F.struct(body.alias("body"), words.alias("w"))), lambda x: F.struct(
        F.log1p(F.size(x["w"])).alias("words"),
        _share(F.log1p(F.size(F.array_distinct(x["w"]))), F.log1p(F.size(x["w"]))).alias("variety"),
        _share(F.length(x["body"]), F.size(x["w"]), 50.0).alias("word_length"),
        _share(F.regexp_count(x["body"], F.lit(r"[^\p{L}\p{N}\s.,]")), F.size(x["w"]), 4.0).alias("symbols"),
        _share(F.regexp_count(x["body"], F.lit(r"\p{Lu}")), F.size(x["w"]), 8.0).alias("capitals"),
        _share(F.regexp_count(x["body"], F.lit(r"\p{N}")), F.size(x["w"]), 8.0).alias("digits"),
        _share(F.regexp_count(x["body"], F.lit(r"(?<!\S)(\S+)\s+\1(?!\S)")), F.size(x["w"])).alias("repeats")))[0]


def _share(part: Column, whole: Column, most: float = 1.0) -> Column:
    return F.least(F.when(whole > 0, part / whole).otherwise(0.0), F.lit(most)).cast("double")


@dataclass
class QualityModel:
    """Trained views and their joint calibration; ``None`` without labels of
    both kinds, when there is nothing to tell documents apart."""

    text_view: LogisticRegressionModel | None
    meta_view: LogisticRegressionModel | None
    combined: LogisticRegressionModel | None

    def score(self, docs: DataFrame, text: str = "text", name: str = "quality") -> DataFrame:
        """``docs`` with the chance that a document is good (1 without labels)."""
        kept = [f"`{c}`" for c in docs.columns if c.lower() != name.lower()]
        if self.combined is None:
            return docs.select(*kept, F.lit(1.0).alias(name))
        return self.chances(with_views(docs, text)).select(*kept, _chance("__combined").alias(name))

    def chances(self, viewed: DataFrame) -> DataFrame:
        return self.combined.transform(_logits(viewed, self.text_view, self.meta_view))


def with_views(docs: DataFrame, text: str = "text", source: str = "source", lang: str = "lang") -> DataFrame:
    """``docs`` with a feature vector for each view."""
    size = F.log1p(F.length(F.coalesce(F.col(text), F.lit("")))).cast("double")
    seen = docs.withColumns({"__p": text_parts(F.col(text)), "__size": size, "__source": F.col(source).cast("string"),
                             "__lang": F.col(lang).cast("string")})
    seen = seen.withColumns({f"__{n}": F.col(f"__p.{n}") for n in TEXT_PARTS}).drop("__p")
    seen = VectorAssembler(inputCols=[f"__{n}" for n in TEXT_PARTS], outputCol=TEXT_VIEW).transform(seen)
    return FeatureHasher(inputCols=["__size", "__source", "__lang"], outputCol=META_VIEW,
                         numFeatures=1024).transform(seen)


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          max_labelled: int = 20_000, rounds: int = 2, sure: float = 0.98) -> QualityModel:
    """Train on at most about ``max_labelled`` labels, chosen by a hash of their
    key, and on all other documents.

    ``labels(doc_id, quality)`` has 1 for good and 0 for bad documents; null
    labels are ignored, and of contradicting labels the lower one counts.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(F.col(key).alias("__key")) \
        .agg(F.min(label).cast("double").alias("__label"))
    known = cut_lineage(_some(known, known.count(), max_labelled), "labels")
    # the labels are bounded by the parameter above
    viewed = cut_lineage(with_views(docs.join(F.broadcast(known), docs[key] == known["__key"], "left"), text)
                         .select("__key", "__label", TEXT_VIEW, META_VIEW)
                         .withColumn("__fold", F.pmod(F.xxhash64("__key", F.lit("fold")), F.lit(5))), "views")
    labelled, pool = viewed.where("__label is not null"), viewed.where("__label is null")
    first, fold = labelled.where("__fold > 0"), labelled.where("__fold = 0")
    if min(part.select("__label").distinct().count() for part in (first, fold)) < 2:
        return QualityModel(None, None, None)
    text_view, meta_view = _fit(first, TEXT_VIEW), _fit(first, META_VIEW)
    for _ in range(rounds):
        marked = _logits(pool, text_view, meta_view)
        text_view, meta_view = (_fit(first.unionByName(_sure(marked, meta_view, sure)), TEXT_VIEW),
                                _fit(first.unionByName(_sure(marked, text_view, sure)), META_VIEW))
    combined = _fit(_logits(fold, text_view, meta_view), "__logits", "__combined")
    return QualityModel(text_view, meta_view, combined)


def _some(rows: DataFrame, n: int, most: int) -> DataFrame:
    """About ``most`` of ``n`` rows by a hash of the key; never over a tenth more."""
    return rows.where(F.pmod(F.xxhash64("__key"), F.lit(max(n, 1))) < most).limit(most + most // 10)


def _fit(rows: DataFrame, view: str, name: str | None = None) -> LogisticRegressionModel:
    name = name or f"{view}_p"
    return LogisticRegression(featuresCol=view, labelCol="__label", probabilityCol=name, rawPredictionCol=f"{name}_raw",
                              predictionCol=f"{name}_label", regParam=1e-3, maxIter=30).fit(rows)


def _chance(name: str) -> Column:
    return vector_to_array(F.col(name))[1]


def _logits(viewed: DataFrame, *views: LogisticRegressionModel) -> DataFrame:
    """Both views' scores as log-odds, the input of the joint calibration."""
    for view in views:
        viewed = view.transform(viewed)
    odds = {f"__odds{i}": vector_to_array(F.col(view.getRawPredictionCol()))[1] for i, view in enumerate(views)}
    return VectorAssembler(inputCols=list(odds), outputCol="__logits").transform(viewed.withColumns(odds))


def _sure(marked: DataFrame, view: LogisticRegressionModel, sure: float) -> DataFrame:
    """Unlabelled documents of which ``view`` is sure, with its label."""
    chance = _chance(view.getProbabilityCol())
    return marked.where((chance >= sure) | (chance <= 1 - sure)).select(
        "__key", F.when(chance >= sure, 1.0).otherwise(0.0).alias("__label"), TEXT_VIEW, META_VIEW, "__fold")
