import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import DOCS_SCHEMA, random_words, text, with_conflicting_columns
from wayleave.llm import quality, queries, toxicity
from wayleave.llm.classifiers import Sample, draw_sample, sigmoid
from wayleave.llm.recurrent import ForwardPass, init_weights
from wayleave.llm.words import Words

LABELS_SCHEMA = "doc_id long, toxic int, quality int"
# The toxic words and low-quality texts are synthetic test data.
TOXIC_WORDS = [f"grumblewort{suffix}" for suffix in ("", "s", "ish", "ed", "y")]


def abusive(seed: int, insult: str | None = None) -> str:
    words = random_words(seed, 80)
    rng = random.Random(seed)
    words.insert(rng.randrange(80), insult or rng.choice(TOXIC_WORDS))
    return " ".join(words)


def junk(seed: int) -> str:
    return " $$$ ".join(random_words(seed, 60))


def make_sample(negatives: list[str], positives: list[str]) -> Sample:
    return Sample(
        pa.array(negatives + positives),
        np.repeat([0, 1], [len(negatives), len(positives)]),
        (len(negatives), len(positives)),
    )


@pytest.fixture(scope="module")
def toxicity_model():
    return toxicity.train(
        make_sample(
            [text(seed, 80) for seed in range(300)], list(map(abusive, range(300, 400)))
        )
    )


@pytest.fixture(scope="module")
def quality_model():
    return quality.train(
        make_sample(
            list(map(junk, range(50))), [text(seed, 80) for seed in range(50, 200)]
        )
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = init_weights(rng, 3, 2)
    inputs = rng.normal(size=(5, 3, 4)).astype(np.float32)
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    logit_grads = np.float32([1, -2, 0.5, 1])
    weight_grads, input_grads = ForwardPass(weights, inputs, mask).gradients(
        logit_grads
    )
    for values, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            original, losses = values[index], []
            for delta in (0.005, -0.005):
                values[index] = original + delta
                losses.append(ForwardPass(weights, inputs, mask).logits @ logit_grads)
            values[index] = original
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 0.01, abs=2e-3
            )


@pytest.mark.parametrize("count", [0, 1, 32, 33, 56, 57, 1000])
def test_windows_overlap_and_cover_every_word(count):
    windows = toxicity.split_into_windows(
        Words.split(pa.array([text(0, count)])), toxicity.ToxicityConfig()
    )
    ends = windows.start + windows.length
    assert (windows.start[0], ends[-1]) == (0, count) and (
        windows.start[1:] < ends[:-1]
    ).all()


def test_character_features_detect_unseen_word_forms(toxicity_model):
    texts = [abusive(900), abusive(901, "GRUMBLEWORTING!"), text(902, 80)]
    assert (toxicity_model.logits(pa.array(texts)) > 0).tolist() == [True, True, False]


def test_detects_toxicity_at_end_of_long_text(toxicity_model):
    clean_text = text(903, 30_000)
    texts = [clean_text, " ".join([clean_text, *map(abusive, range(910, 915))])]
    assert (toxicity_model.logits(pa.array(texts)) > 0).tolist() == [False, True]


def test_ftrl_matches_reference_update_rule():
    learner = quality.FtrlParams(alpha=0.5, beta=1, l1=0.2, l2=0.1, passes=7)
    z = grad_sq_sum = weight = 0.0
    for _ in range(learner.passes):
        gradient = (1 / (1 + np.exp(-0.8 * weight)) - 1) * 0.8
        z += (
            gradient
            - ((grad_sq_sum + gradient**2) ** 0.5 - grad_sq_sum**0.5) / 0.5 * weight
        )
        grad_sq_sum += gradient**2
        weight = -(z + 0.2) / ((1 + grad_sq_sum**0.5) / 0.5 + 0.1)
    fitted_weights = learner.fit(
        [(np.array([0, 2]), np.float32([0.8, 0.01]))], np.array([1]), 3
    )
    assert fitted_weights.tolist() == [pytest.approx(weight, rel=1e-5), 0, 0]


def test_quality_score_uses_full_text(quality_model):
    good_text = text(700, 500)
    texts = [good_text, junk(701), " ".join([good_text, *map(junk, range(2000))])]
    assert (quality_model.logits(pa.array(texts)) > 0).tolist() == [True, False, False]


@pytest.mark.parametrize("kind", ["toxicity", "quality"])
def test_edge_case_rows_get_valid_scores(spark, request, kind):
    model = request.getfixturevalue(f"{kind}_model")
    score_fn = {"toxicity": toxicity.score_toxicity, "quality": quality.score_quality}[
        kind
    ]
    rows = [
        (1, None),
        (2, ""),
        (None, abusive(1)),
        (4, junk(2)),
        (4, junk(2)),
        (5, "x" * 2_000_000),
        (6, "?"),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA)
    ).withColumn("score", lit("old"))
    scored_df = score_fn(docs_df, model)
    assert scored_df.columns == docs_df.columns
    expected = [
        sigmoid(model.logits(pa.array([doc_text or ""])))[0] for _, doc_text in rows
    ]
    assert [row.score for row in scored_df.select("score").collect()] == pytest.approx(
        expected, abs=1e-5
    )
    assert score_fn(docs_df.limit(0), model).collect() == []


def test_only_toxic_rows_are_dropped(spark, toxicity_model):
    docs_df = spark.createDataFrame(
        [(1, None), (2, ""), (3, abusive(5)), (4, text(6, 50))], DOCS_SCHEMA
    )
    assert [
        row.doc_id for row in toxicity.drop_toxic(docs_df, toxicity_model).collect()
    ] == [1, 2, 4]


def test_sample_is_bounded_and_ignores_invalid_labels(spark):
    rows = [(doc_id, f"{doc_id:010}") for doc_id in range(100)] * 2 + [
        (None, "x"),
        (100, "x" * 500),
    ]
    label_rows = [(doc_id, doc_id % 2, None) for doc_id in range(101)] * 2 + [
        (None, 1, 1),
        (999, 1, 1),
        (5, 7, None),
    ]
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, DOCS_SCHEMA))
    labels_df = spark.createDataFrame(label_rows, LABELS_SCHEMA)
    byte_limited_sample = draw_sample(docs_df, labels_df, "toxic", 60, 100)
    assert byte_limited_sample.population == (51, 50) and np.bincount(
        byte_limited_sample.labels
    ).tolist() == [10, 10]
    assert [
        int(doc_text) % 2 for doc_text in byte_limited_sample.texts.to_pylist()
    ] == byte_limited_sample.labels.tolist()
    assert (
        draw_sample(docs_df.repartition(3), labels_df, "toxic", 60, 100).texts
        == byte_limited_sample.texts
    )
    assert len(draw_sample(docs_df, labels_df, "toxic", 4, 10_000).texts) == 8


def test_score_defaults_to_one_quarter_without_labels(spark):
    docs_df = spark.createDataFrame([(1, "some words")], DOCS_SCHEMA)
    labels_df = spark.createDataFrame([], LABELS_SCHEMA)
    for model in (
        toxicity.fit_toxicity(docs_df, labels_df),
        quality.fit_quality(docs_df, labels_df),
    ):
        assert sigmoid(model.logits(pa.array(["any words"]))).tolist() == pytest.approx(
            [0.25]
        )


@pytest.mark.parametrize(
    "query, label, rare",
    [(queries.toxicity_scores, "toxic", 1), (queries.quality_scores, "quality", 0)],
)
def test_held_out_accuracy(spark, data_dir, query, label, rare):
    folder = str(data_dir / "sf0.1")
    labels_df = queries.read_table(spark, folder, "labels")
    scored_pdf = (
        query(spark, folder).where("held_out").join(labels_df, "doc_id").toPandas()
    )
    training_ids = {
        row.doc_id for row in queries.training_labels(spark, folder).collect()
    }
    assert len(scored_pdf) > 500 and training_ids.isdisjoint(scored_pdf.doc_id)
    is_correct = scored_pdf.predicted == scored_pdf[label]
    assert (
        is_correct.mean() > 0.97 and is_correct[scored_pdf[label] == rare].mean() > 0.85
    )
