"""Tests for secret scanning. All credentials are fake and come from a seeded random generator."""

import string
import time
from random import Random

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector

from airledger.llm.forest import fit_random_forest
from airledger.llm.secret_candidates import find_candidates
from airledger.llm.secret_examples import (
    LABELLED_FINDINGS_SCHEMA,
    generate_synthetic_findings,
)
from airledger.llm.secret_scan import (
    default_secret_filter,
    fit_secret_filter,
    scan_secrets,
)
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, table


def random_string(
    length: int, alphabet: str = string.ascii_letters + string.digits
) -> str:
    return "".join(Random(length).choices(alphabet, k=length))


HEX_TOKEN = random_string(40, "0123456789abcdef")
SECRETS_BY_TEMPLATE = {
    'mail a@mail.example.com token = "{}" now': HEX_TOKEN,
    "é😀 STRIPE_SECRET={}\nnext": random_string(30),
    "found {} in the log": "ghp_" + random_string(36),
    "cookie sid-{}; path": f"eyJ{random_string(17)}-{random_string(9)}.eyJ{random_string(31)}.{random_string(20)}-{random_string(22)}",
    "id {}.": "AKIA" + random_string(16, string.ascii_uppercase + "234567"),
    "mysql://root:{}@10.0.0.1/shop": random_string(14),
    "key follows\n{}\nbye": f"-----BEGIN PRIVATE KEY-----\n{random_string(64)}\n{random_string(30)}==\n-----END PRIVATE KEY-----",
    generate_text(1, 50_000) + " passwd: {}": random_string(12),
}
NON_SECRET_TEXTS = [
    f"fixed in commit {HEX_TOKEN} last week",
    'api_key = "your_api_key_here"',
    "password: ${DATABASE_PASSWORD}",
    "token = read_token_from_header()",
    "see AbstractSingletonProxyFactoryBean for details",
    "SECRET=" + "x" * 32,
]


@pytest.fixture(scope="module")
def model(spark):
    return default_secret_filter(spark)


def test_redacts_secrets_and_preserves_false_positives(spark, model):
    texts = [
        template.format(secret) for template, secret in SECRETS_BY_TEMPLATE.items()
    ] + NON_SECRET_TEXTS
    scanned_rows = (
        scan_secrets(documents(spark, list(enumerate(texts))), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.redacted for row in scanned_rows] == [
        template.format("<SECRET>") for template in SECRETS_BY_TEMPLATE
    ] + NON_SECRET_TEXTS
    assert [
        row.text[finding.start : finding.end]
        for row in scanned_rows
        for finding in row.findings
    ] == list(SECRETS_BY_TEMPLATE.values())
    assert all(row.n_candidates for row in scanned_rows)


def test_accuracy_on_held_out_findings(spark, model):
    held_out_df = generate_synthetic_findings(spark, model.dictionary, 1_000, seed=1)
    scanned_df = scan_secrets(held_out_df, model, "path").filter("n_candidates > 0")
    assert (
        scanned_df.selectExpr("avg(int(is_secret = (size(findings) > 0)))").first()[0]
        > 0.97
    )


def test_learns_path_features_from_custom_findings(spark):
    text = f"token = {HEX_TOKEN}"
    findings = [
        (text, "tests/data.py", 8, False),
        (text, "prod.env", 8, True),
        (None, None, 0, True),
        (text,),
    ]
    findings += [
        (f"token = {random_string(n)}", *finding[1:])
        for n in range(20, 60)
        for finding in findings[:2]
    ]
    model = fit_secret_filter(table(spark, LABELLED_FINDINGS_SCHEMA, findings), ())
    scanned_df = scan_secrets(
        documents(spark, [(1, text, None, "spec/a.js"), (2, text, None, "config.ini")]),
        model,
    )
    assert collect_sorted_tuples(scanned_df, "doc_id", "size(findings)") == [
        (1, 0),
        (2, 1),
    ]


def test_random_forest_probabilities_match_spark_ml(spark):
    points = np.random.default_rng(0).normal(size=(200, 4))
    rows = [(point.tolist(), int(point[0] * point[1] > point[2])) for point in points]
    train_df = table(spark, "features array<double>, label int", rows)
    vectors_df = train_df.withColumn("features", array_to_vector("features"))
    spark_model = RandomForestClassifier(
        numTrees=5, maxDepth=3, featureSubsetStrategy="onethird", seed=0
    ).fit(vectors_df)
    expected = [
        row.probability[1] for row in spark_model.transform(vectors_df).collect()
    ]
    assert fit_random_forest(train_df, 5, 3).probability(points) == pytest.approx(
        expected
    )


def test_edge_case_rows_empty_input_and_empty_training_set(spark, model):
    docs_df = documents(spark, make_edge_case_rows())
    assert collect_sorted_tuples(
        scan_secrets(docs_df, model), "doc_id", "redacted", "`a.b`"
    ) == collect_sorted_tuples(docs_df, "doc_id", "text", "`a.b`")
    assert scan_secrets(documents(spark, []), model).isEmpty()
    untrained_model = fit_secret_filter(table(spark, LABELLED_FINDINGS_SCHEMA, []), ())
    assert collect_sorted_tuples(
        scan_secrets(documents(spark, [(1, NON_SECRET_TEXTS[0])]), untrained_model),
        "size(findings)",
    ) == [(1,)]


@pytest.mark.parametrize(
    "opening", ["eyJ-", "eyJabcdefgh-", "://a:b", "-----BEGIN PRIVATE KEY-----a"]
)
def test_repeated_partial_matches_run_in_linear_time(opening):
    start_time = time.process_time()
    assert len(find_candidates(opening * 50_000)) <= 1
    assert time.process_time() - start_time < 5
