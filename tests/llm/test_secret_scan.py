"""Tests for secret scanning. All keys and passwords are fake, derived from hashes of plain words."""

import base64
import re
import string
from itertools import groupby, pairwise

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import avg, col

from facetframe.llm.queries import leaked_secrets
from facetframe.llm.secret_examples import generate_synthetic_findings
from facetframe.llm.secret_scan import (
    CONTEXT_CHARS,
    DICTIONARY_WORDS,
    SecretForest,
    extract_features,
    find_candidates,
    redact_secrets,
    scan_secrets,
    train_forest,
)
from tests.compare import assert_rows_equal, get_physical_plan, read_records
from tests.llm.corpus import frame, prose, sha256

FAKE_HEX_SECRET = sha256("made up")[:40]
FAKE_BASE64_SECRET = base64.b64encode(
    bytes.fromhex(sha256("also made up")), b"Qz"
).decode()[:36]


@pytest.fixture(scope="module")
def forest(spark) -> SecretForest:
    return train_forest(generate_synthetic_findings(spark))


def test_held_out_accuracy(spark, forest):
    scored_df = forest.with_scores(
        generate_synthetic_findings(spark, count=2000, seed=1)
    )
    accuracy_df = scored_df.groupBy("is_secret").agg(
        avg(((col("score") >= 0.5) == col("is_secret")).cast("int"))
    )
    assert [accuracy >= 0.96 for _, accuracy in accuracy_df.collect()] == [True, True]


def test_filters_false_positives(spark, forest):
    key_block = f"-----BEGIN RSA PRIVATE KEY-----\n{FAKE_BASE64_SECRET * 2}\n{FAKE_BASE64_SECRET[::-1]}\nAb==\n-----END RSA PRIVATE KEY-----"
    secrets = [
        (f'😀\x00 api_key = "{FAKE_HEX_SECRET}"', FAKE_HEX_SECRET),
        (
            f"export DB_PASSWORD={FAKE_BASE64_SECRET[:12]}!\n",
            f"{FAKE_BASE64_SECRET[:12]}!",
        ),
        (f"I pasted ghp_{FAKE_BASE64_SECRET} by mistake", f"ghp_{FAKE_BASE64_SECRET}"),
        (
            f"mysql://app:{FAKE_BASE64_SECRET[3:17]}@db.example.org",
            FAKE_BASE64_SECRET[3:17],
        ),
        (f"{key_block}\nand more", key_block),
        (f'{prose(0, 200_000)} token: "{FAKE_BASE64_SECRET}"', FAKE_BASE64_SECRET),
    ]
    non_secrets = [
        f"fixed in commit {FAKE_HEX_SECRET} last week",
        'api_key = "your_api_key_here"',
        'password: "${DATABASE_PASSWORD}"',
        f'token = "{"x" * 32}"',
        "see DefaultConnectionFactoryBuilder for that",
        "eine Donaudampfschifffahrtsgesellschaft in Wien",
    ]
    docs = frame(spark, list(enumerate([*(text for text, _ in secrets), *non_secrets])))
    assert find_candidates(docs).select("doc_id").distinct().count() == len(
        secrets
    ) + len(non_secrets)
    expected = [
        (doc_id, text.index(secret), text.index(secret) + len(secret), sha256(secret))
        for doc_id, (text, secret) in enumerate(secrets)
    ]
    assert_rows_equal(scan_secrets(docs, forest).drop("score"), expected)


def test_detects_secrets_after_long_names_and_inside_other_values(spark, forest):
    password = f"{FAKE_BASE64_SECRET[:11]}-9"
    key_id = f"AKIA{FAKE_BASE64_SECRET[:16].upper()}"
    secrets = [
        (f'production_database_secret_token = "{FAKE_HEX_SECRET}"', FAKE_HEX_SECRET),
        (f"PRODUCTION_DATABASE_PASSWORD={password}", password),
        (f'PRODUCTION_DATABASE_PASSWORD="{password}"', password),
        (f"environment: DB_PASSWORD={password}", password),
        (f"STORAGE_ACCESS_KEY_ID={key_id}", key_id),
        (f'DATABASE_URL="postgresql://app:{password}@db.internal/main"', password),
        (f"cache at redis://:{password}@cache.internal", password),
        (
            f'url = "https://maps.internal/v1?api_key={FAKE_HEX_SECRET}&zoom=3"',
            FAKE_HEX_SECRET,
        ),
        (f"secret={FAKE_BASE64_SECRET}== afterwards", f"{FAKE_BASE64_SECRET}=="),
    ]
    non_secrets = [
        f'expected_artifact_checksum = "{FAKE_HEX_SECRET}"',
        f"LATEST_RELEASE_COMMIT_HASH={FAKE_HEX_SECRET}",
    ]
    docs = frame(spark, list(enumerate([*(text for text, _ in secrets), *non_secrets])))
    expected = [
        (doc_id, text.index(secret), text.index(secret) + len(secret))
        for doc_id, (text, secret) in enumerate(secrets)
    ]
    assert_rows_equal(
        scan_secrets(docs, forest).select("doc_id", "start", "end"), expected
    )


def test_detects_and_redacts_short_or_unusual_passwords_and_private_keys(spark, forest):
    key_body = f"{FAKE_BASE64_SECRET * 2}\n{FAKE_BASE64_SECRET[::-1] * 2}\nAb=="
    encrypted_body = f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{FAKE_HEX_SECRET[:32].upper()}\n\n{key_body}"
    pem = f"-----BEGIN RSA PRIVATE KEY-----\n{encrypted_body}\n-----END RSA PRIVATE KEY-----"
    pgp = f"-----BEGIN PGP PRIVATE KEY BLOCK-----\nVersion: 2\n\n{key_body}\n=Ab1c\n-----END PGP PRIVATE KEY BLOCK-----"
    secrets = [
        ('password = "%s"', "Xk9#mQ2"),
        ('password = "%s"', "Xk9 mQ2 vLp8z tt"),
        ("DB_PASSWORD=%s", "Xk9.mQ2(vLp&8z"),
        ("DB_PASSWORD=%s\nDEBUG=1", "Xk9mQ2vLp8&zR4tY7u"),
        ("PRODUCTION_DATABASE_PASSWORD=%s", "Xk9#mQ2"),
        ("password:%s", "Xk9mQ2vLp8zR"),
        ("<db><password>%s</password></db>", "Xk9mQ2vLp8zR"),
        ("{'user': 'app', 'passwd': '%s'}", "tulip42"),
        ("ftp://app:%s@files.example.org", "x9#Q2"),
        ('{"Authorization": "Bearer %s"}', FAKE_BASE64_SECRET),
        ("Here it is:\n%s\nThanks.", pem),
        ("key: %s", pgp),
        (r'{"private_key": "%s\n", "id": 7}', pem.replace("\n", r"\n")),
        ("%s and then it was cut off", pem[: pem.index("\nAb==")]),
    ]
    non_secrets = [
        "The key: practice every day. Forgot your password: click here.",
        'password = get_password()\ntoken = os.environ["TOKEN"]\nsecret: null\nmax_tokens=2048',
        '{"author": "Alex Doe", "keyword": "garden", "password": "Please enter it again"}',
        None,
    ]
    docs = frame(
        spark,
        list(
            enumerate(
                [*(template % secret for template, secret in secrets), *non_secrets]
            )
        ),
    )

    expected = [
        (doc_id, template.index("%s"), template.index("%s") + len(secret))
        for doc_id, (template, secret) in enumerate(secrets)
    ]
    assert_rows_equal(
        scan_secrets(docs, forest).select("doc_id", "start", "end"), expected
    )
    assert_rows_equal(
        redact_secrets(docs, forest),
        enumerate([*(template % "[SECRET]" for template, _ in secrets), *non_secrets]),
    )


def test_features_match_python_reference(spark):
    def get_char_class(character):
        return character.islower(), character.isupper(), character.isdigit()

    findings_df = generate_synthetic_findings(spark, count=400, seed=2)
    features = extract_features(*map(col, ("value", "before", "after", "path")))
    for row in findings_df.withColumns(features).collect():
        value, codepoint_deltas = row.value, [
            ord(current) - ord(previous) for previous, current in pairwise(row.value)
        ]
        words = re.findall(
            "|".join(sorted(DICTIONARY_WORDS, key=len, reverse=True)), value.lower()
        )
        expected_counts = {
            "class_transitions": len(list(groupby(value, get_char_class))) - 1,
            "repeating_transitions": codepoint_deltas.count(0),
            "counting_transitions": codepoint_deltas.count(1),
            "digit_share": sum(map(str.isdigit, value)),
            "hexadecimal_share": sum(
                character in string.hexdigits for character in value
            ),
            "separator_share": sum(character in "-_./:" for character in value),
            "dictionary_coverage": len("".join(words)),
        }
        assert {
            name: row[name] * row.length for name in expected_counts
        } == pytest.approx(expected_counts) and row.length == len(value)
        identifier = ["", *re.findall(r"[\w.-]+", row.before.lower())][-1]
        assert row.named_as_password == identifier.endswith(
            ("pass", "password", "passwd", "passphrase", "pwd", "secret")
        )
        assert row.in_sample_path == row.path.lower().startswith(
            ("test", "doc", "example", "readme", "spec")
        )


def test_compiled_forest_matches_fitted_model_predictions(spark, monkeypatch):
    models = []
    original_fit = RandomForestRegressor.fit
    monkeypatch.setattr(
        RandomForestRegressor,
        "fit",
        lambda *args: models.append(original_fit(*args)) or models[0],
    )
    forest = train_forest(
        generate_synthetic_findings(spark, count=1_000), trees=5, depth=7
    )
    features = extract_features(*map(col, ("value", "before", "after", "path")))
    held_out_df = forest.with_scores(
        generate_synthetic_findings(spark, count=300, seed=3)
    ).withColumns(features)
    scored_df = models[0].transform(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(
            held_out_df
        )
    )
    compiled_scores, predictions = zip(
        *scored_df.select("score", "prediction").collect()
    )
    assert compiled_scores == pytest.approx(predictions) and len(set(predictions)) > 20


def test_extracts_context_for_densely_packed_candidates(spark):
    text = (
        f"😀 {FAKE_HEX_SECRET} é "
        + "".join(f"={FAKE_HEX_SECRET[n % 30 :][:8]}" for n in range(5000))
        + f" {FAKE_BASE64_SECRET}"
    )
    candidates = find_candidates(frame(spark, [(1, text)])).collect()
    assert len(candidates) == 5002
    for row in candidates:
        context = (
            text[max(row.start - CONTEXT_CHARS, 0) : row.start],
            text[row.end : row.end + CONTEXT_CHARS],
        )
        assert (row.value, row.before, row.after) == (
            text[row.start : row.end],
            *context,
        )


def test_detects_only_assigned_tokens_in_sample_without_python_udfs(spark, sample_dir):
    expected = [
        (doc["doc_id"], offset + 9, offset + 49)
        for doc in read_records(sample_dir, "documents")
        if " = " in doc["text"]
        for offset in range(len(doc["text"]))
        if doc["text"].startswith(('token = "', 'TOKEN = "'), offset)
    ]
    findings_df = leaked_secrets(spark, sample_dir)
    assert expected and "Python" not in get_physical_plan(findings_df)
    assert_rows_equal(findings_df.select("doc_id", "start", "end"), expected)


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    training_schema = (
        "value string, before string, after string, path string, is_secret boolean"
    )
    untrained_forest = train_forest(
        frame(spark, [(None, None, None, None, None)], training_schema)
    )
    rows = [
        *[(None, f"a {FAKE_HEX_SECRET} b {FAKE_HEX_SECRET}", None)] * 2,
        (None, FAKE_HEX_SECRET, None),
        (1, None, "x"),
        (2, "", "x"),
    ]
    docs = frame(
        spark,
        [(*row, "own") for row in rows],
        "doc_id bigint, text string, file string, value string",
    )
    findings_df = scan_secrets(docs, untrained_forest, path="file")
    assert_rows_equal(
        findings_df.drop("value_sha256"),
        [(None, 2, 42, 1.0), (None, 45, 85, 1.0), (None, 0, 40, 1.0)],
    )
    assert scan_secrets(frame(spark, []), untrained_forest).collect() == []
