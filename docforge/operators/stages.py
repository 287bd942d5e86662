"""The text cleaner as a saveable ``pyspark.ml`` pipeline.

Every stage is a column-in, column-out ``Transformer`` whose work is a built-in
expression, so a loaded pipeline plans exactly like the column functions and stays
inside whole-stage codegen.  Stages persist their parameters as JSON and are found
again by class path, so the package must be importable on the cluster.

Stages, in order: ``WordTokenizer`` -> ``StopWordFilter`` -> ``ShortTokenFilter`` ->
``EntityTagger``; ``apply_cleaner`` then replaces the text column with the document.
No stage learns from data, so fitting on any rows gives the same cleaner.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.functions import text as tx
from docforge.runtime import path_names


class _ColumnStage(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    def _set_io(self, inputCol, outputCol):
        if inputCol is not None:
            self._set(inputCol=inputCol)
        if outputCol is not None:
            self._set(outputCol=outputCol)


class WordTokenizer(_ColumnStage):
    """Lower-cased word tokens by a regular expression of token characters."""

    pattern = Param(Params._dummy(), "pattern", "regex of one token", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, pattern=tx.ASCII_WORD):
        super().__init__()
        self._setDefault(pattern=tx.ASCII_WORD)
        self._set_io(inputCol, outputCol)
        self._set(pattern=pattern)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOutputCol(), tx.tokenize(self.getInputCol(), self.getOrDefault(self.pattern)))


class StopWordFilter(_ColumnStage):
    """Removes stop words, keeping order and repeats; null stays null."""

    stopWords = Param(Params._dummy(), "stopWords", "words to remove", typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, stopWords=None):
        super().__init__()
        self._setDefault(stopWords=list(tx.STOP_WORDS))
        self._set_io(inputCol, outputCol)
        if stopWords is not None:
            self._set(stopWords=list(stopWords))

    def _transform(self, df: DataFrame) -> DataFrame:
        words = self.getOrDefault(self.stopWords)
        return df.withColumn(self.getOutputCol(), tx.remove_stopwords(self.getInputCol(), words))


class ShortTokenFilter(_ColumnStage):
    """Keeps tokens of at least ``minLength`` characters; a null list gives ``[]``."""

    minLength = Param(Params._dummy(), "minLength", "shortest kept token", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, minLength=2):
        super().__init__()
        self._setDefault(minLength=2)
        self._set_io(inputCol, outputCol)
        self._set(minLength=minLength)

    def _transform(self, df: DataFrame) -> DataFrame:
        n = self.getOrDefault(self.minLength)
        return df.withColumn(self.getOutputCol(), tx.drop_short_tokens(self.getInputCol(), n))


class EntityTagger(_ColumnStage):
    """Entity strings of a token list.

    ``phrasesPath`` names a saved phrase dictionary (see ``docforge.operators.entities``);
    without one the stage yields ``[]``.  ``modelPath`` names a saved entity model instead
    (see ``docforge.operators.entity_model``), which reads a text column.  Another tagger is configured by its import
    name in ``taggerName`` (``module:function``), never by a pickled callable.
    """

    phrasesPath = Param(Params._dummy(), "phrasesPath", "saved phrase dictionary", typeConverter=TypeConverters.toString)
    taggerName = Param(Params._dummy(), "taggerName", "module:function of a tagger", typeConverter=TypeConverters.toString)

    modelPath = Param(Params._dummy(), "modelPath", "saved entity model", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, phrasesPath="", taggerName="", modelPath=""):
        super().__init__()
        self._setDefault(phrasesPath="", taggerName="", modelPath="")
        self._set_io(inputCol, outputCol)
        self._set(phrasesPath=phrasesPath, taggerName=taggerName, modelPath=modelPath)

    def _transform(self, df: DataFrame) -> DataFrame:
        from docforge.operators import entities, entity_model

        src, dst = self.getInputCol(), self.getOutputCol()
        path = self.getOrDefault(self.phrasesPath)
        name = self.getOrDefault(self.taggerName)
        if path:
            return entities.tag_saved_phrases(df, path, src, dst)
        if model := self.getOrDefault(self.modelPath):
            tag = entity_model.entity_tagger(entity_model.load_entity_model(df.sparkSession, model))
            return df.withColumn(dst, tag(F.col(src)))
        if name:
            return df.withColumn(dst, entities.model_tagger_column(src, name))
        return df.withColumn(dst, tx.empty_tokens())


def build_cleaner(text_col: str, *, pattern: str = tx.ASCII_WORD, min_len: int = 2, extra_stages=(), **tagger) -> Pipeline:
    """The four-stage cleaner reading ``text_col``; ``extra_stages`` run before tagging."""
    stages = [
        WordTokenizer(inputCol=text_col, outputCol="_words", pattern=pattern),
        StopWordFilter(inputCol="_words", outputCol="tokens_clean"),
        ShortTokenFilter(inputCol="tokens_clean", outputCol="tokens", minLength=min_len),
        *extra_stages,
        EntityTagger(inputCol=text_col if tagger.get("modelPath") else "tokens", outputCol="tokens_ner", **tagger),
    ]
    return Pipeline(stages=stages)


def apply_cleaner(model: PipelineModel, df: DataFrame, text_col: str, out_text_col: str | None = None) -> DataFrame:
    """Run a cleaner and replace the text (or ``out_text_col``) with the document."""
    out = model.transform(df).drop("_words")
    return out.withColumn(out_text_col or text_col, tx.join_tokens("tokens"))


def fit_and_save(df: DataFrame, path: str, text_col: str, **options) -> PipelineModel:
    """Fit the cleaner on ``df`` and save it to ``path``, replacing an earlier copy."""
    model = build_cleaner(text_col, **options).fit(df)
    model.write().overwrite().save(path)
    return model


def load_cleaner(spark: SparkSession, path: str, fit_on: DataFrame | None = None, text_col: str = "document") -> PipelineModel:
    """Load a saved cleaner; when none is saved and ``fit_on`` is given, fit and save first."""
    if fit_on is not None and path_names(spark, path) is None:
        fit_and_save(fit_on, path, text_col)
    return PipelineModel.load(path)
