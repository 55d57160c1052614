"""MLlib pipelines for the direction models, with every preprocessing step inside the pipeline.

Keeping tokenising, the vocabulary, price scaling and the classifier in one ``PipelineModel``
means a saved model carries its vocabulary and scaling statistics, so scoring never refits
anything and a reloaded model scores exactly as the fitted one. All stages run in the JVM:
the tokeniser and the scaler are ``SQLTransformer`` statements, not Python code.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsimpact.functions.probs import first_argmax
from newsimpact.functions.text import VOCAB_FILTERS
from newsimpact.operators.sequences import FEATURES
from newsimpact.operators.textops import fit_vocabulary

NUM_WORDS = 5000
REG_PARAM = 0.01
# Validation accuracy no longer changes after about 20 optimiser iterations on these inputs.
MAX_ITER = 20


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _filters_class() -> str:
    escaped = "".join("\\" + ch if ch in "\\[]^-" else ch for ch in VOCAB_FILTERS)
    return "[" + escaped.replace("\t", "\\t").replace("\n", "\\n") + "]"


def word_tokenizer(input_col: str = "text", output_col: str = "words") -> SQLTransformer:
    """Words by the vocabulary rules: lower case, punctuation but the apostrophe to spaces."""
    pattern = _sql_literal(_filters_class())
    return SQLTransformer(statement=(
        f"SELECT *, filter(split(regexp_replace(lower(coalesce({input_col}, '')), {pattern}, ' '), ' '), "
        f"w -> w <> '') AS {output_col} FROM __THIS__"))


def price_columns(length: int) -> list[str]:
    """Names of the flattened, scaled price inputs: one per (step, feature)."""
    return [f"px_{t}_{f}" for t in range(length) for f in FEATURES]


def sequence_scaler(stats: list[tuple[str, float, float]], length: int,
                    input_col: str = "seq") -> SQLTransformer:
    """Scale each [open, high, low, close] step with fixed statistics, one column per value.

    The statistics are literals of the statement, so they are saved with the model.
    """
    if [s[0] for s in stats] != FEATURES:
        raise ValueError(f"statistics must be given in feature order {FEATURES}")
    cols = []
    for t in range(length):
        for i, (name, mean, std) in enumerate(stats):
            cols.append(f"({input_col}[{t}][{i}] - ({mean!r})) / ({std!r}) AS px_{t}_{name}")
    return SQLTransformer(statement=f"SELECT *, {', '.join(cols)} FROM __THIS__")


def frequent_words(rows: DataFrame, num_words: int = NUM_WORDS) -> list[str]:
    """The vocabulary of ``rows``, most frequent words first; its size is bounded by ``num_words``."""
    found = fit_vocabulary(rows, "news_id", num_words=num_words).orderBy("token_id").collect()
    # Without any word the model is left with its intercepts; the empty word never occurs.
    return [r["token"] for r in found] or [""]


def _word_counts(words: list[str], output: str) -> CountVectorizerModel:
    return CountVectorizerModel.from_vocabulary(words, inputCol="words", outputCol=output)


def text_features(words: list[str]) -> PipelineModel:
    """Counts of ``words`` in ``text``, as ``features``."""
    return PipelineModel(stages=[word_tokenizer(), _word_counts(words, "features")])


def fit_directions(rows: DataFrame, reg_param: float = REG_PARAM, max_iter: int = MAX_ITER) -> PipelineModel:
    """Multinomial regression of label on features."""
    return Pipeline(stages=[LogisticRegression(family="multinomial", labelCol="label", featuresCol="features",
                                               regParam=reg_param, maxIter=max_iter)]).fit(rows)


def fit_text(rows: DataFrame, words: list[str] | None = None, reg_param: float = REG_PARAM,
             max_iter: int = MAX_ITER) -> PipelineModel:
    """Three-class direction model on text alone: word counts and multinomial regression.

    ``rows`` have news_id, text and label. The vocabulary is fitted on them unless given.
    """
    counts = text_features(words or frequent_words(rows))
    # A fixed row order inside each partition fixes the order of the optimiser's sums, so a
    # refit on the same rows gives the same model on any cluster.
    model = fit_directions(counts.transform(rows.sortWithinPartitions("news_id")), reg_param, max_iter)
    return PipelineModel(stages=[*counts.stages, *model.stages])


def fit_multimodal(rows: DataFrame, stats: list[tuple[str, float, float]], length: int,
                   reg_param: float = REG_PARAM, max_iter: int = MAX_ITER) -> PipelineModel:
    """Binary up/down model on word counts joined to scaled, flattened price sequences.

    ``rows`` have news_id, text, label, seq and weight.
    """
    return Pipeline(stages=[
        word_tokenizer(), _word_counts(frequent_words(rows), "tf"), sequence_scaler(stats, length),
        VectorAssembler(inputCols=["tf", *price_columns(length)], outputCol="features"),
        LogisticRegression(family="binomial", labelCol="label", featuresCol="features",
                           weightCol="weight", regParam=reg_param, maxIter=max_iter),
    ]).fit(rows.sortWithinPartitions("news_id"))


def class_probabilities(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns with ``probabilities`` (array) and ``pred_label`` (first maximum)."""
    scored = model.transform(rows)
    probs = vector_to_array(F.col("probability")).alias("probabilities")
    return scored.select(*keep, probs).withColumn("pred_label", first_argmax("probabilities"))


def up_probability(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns with ``p_up`` (probability of label 1) and ``pred`` (1 if above 0.5)."""
    scored = model.transform(rows)
    p_up: Column = vector_to_array(F.col("probability"))[1]
    return scored.select(*keep, p_up.alias("p_up")).withColumn(
        "pred", (F.col("p_up") > 0.5).cast("int"))
