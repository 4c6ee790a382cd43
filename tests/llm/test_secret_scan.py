"""Test secret scanning. All keys, tokens and passwords in this file are fake."""

import math
import random
import string
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from hullmark.llm import queries
from hullmark.llm.secret_scan import ALLOW_LIST, scan_secrets, window_entropies
from hullmark.sources.tables import table_path
from tests.helpers import collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df

HEX_KEY = sha256(b"made up").hexdigest()[:40]
MIXED_KEY = "q7Zp0Lw9XvB3nRt6YhK1sDfG8jMc2aUe"


def scan_for_secrets(spark, texts, **options):
    scanned_df = scan_secrets(
        make_documents_df(
            spark, [(doc_id, text, None) for doc_id, text in enumerate(texts)]
        ),
        **options,
    )
    return [
        [(kind, texts[doc_id][start:end]) for kind, start, end in spans]
        for doc_id, spans in sorted(scanned_df.collect())
    ]


@given(st.text("abc1é", max_size=40), st.integers(1, 12))
def test_incremental_entropy_matches_brute_force(text, window_size):
    counts_per_window = (
        Counter(text[start : start + window_size]).values()
        for start in range(len(text) - window_size + 1)
    )
    expected = [
        -sum(n / window_size * math.log2(n / window_size) for n in counts)
        for counts in counts_per_window
    ]
    assert list(window_entropies(text, window_size)) == pytest.approx(
        expected, abs=1e-9
    )


def test_detects_known_patterns_and_ignores_near_misses(spark):
    cases = {
        "😀 Api_Key' : 'hunter2222' x": [("assign", "Api_Key' : 'hunter2222")],
        "password=1234567, token\t= longenough": [],
        "token=secret: swallowed": [],
        "to\N{KELVIN SIGN}en=longenough": [],
        "AKIAAAAAAAAAAAAA, AKIAAAAAAAAAAAA": [("access", "AKIAAAAAAAAAAAAA")],
        f"g{'a' * 32}g {'a' * 31}": [("hex", "a" * 32)],
        f"secret={HEX_KEY}": [
            ("assign", f"secret={HEX_KEY}"),
            ("hex", HEX_KEY),
            ("entropy_hex", HEX_KEY),
        ],
        f"Bearer {MIXED_KEY}.": [("entropy_mixed", MIXED_KEY)],
        "Donaudampfschifffahrtsgesellschaft1829 3141592653589793238462643383279": [],
    }
    assert dict(zip(cases, scan_for_secrets(spark, list(cases)))) == cases


def test_sliding_window_detects_key_in_long_low_entropy_string(spark):
    (((kind, matched_text),),) = scan_for_secrets(
        spark, ["z" * 200_000 + MIXED_KEY + "y" * 500]
    )
    assert (
        kind == "entropy_mixed"
        and MIXED_KEY in matched_text
        and len(matched_text) < 2 * len(MIXED_KEY)
    )


def test_fully_matches_random_keys_with_high_recall(spark):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
        "0123456789ABCDEF",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=40))
        for alphabet in alphabets
        for _ in range(100)
    ]
    detections = scan_for_secrets(spark, [f"see {key} here" for key in keys])
    assert sum(
        key in dict(spans).values() for key, spans in zip(keys, detections)
    ) >= 0.97 * len(keys)


def test_allow_list_suppresses_entropy_matches_but_not_known_patterns(spark):
    texts = [
        f"sha512-{MIXED_KEY}",
        f"EXAMPLE_{HEX_KEY.upper()}",
        "/opt/Quartz7/jumping-fox/vw_2048/blocks",
        MIXED_KEY,
    ]
    detections = scan_for_secrets(
        spark, [*texts, HEX_KEY], allow_list=[*ALLOW_LIST, f"^({MIXED_KEY}|{HEX_KEY})$"]
    )
    assert detections == [[], [], [], [], [("hex", HEX_KEY)]]


def test_edge_case_documents_and_empty_input_have_no_spans(odd_docs, no_docs):
    assert Counter(
        (doc_id, *spans) for doc_id, spans in scan_secrets(odd_docs).collect()
    ) == Counter(row[:1] for row in EDGE_CASE_ROWS)
    assert scan_secrets(no_docs).collect() == []


def test_invalid_utf8_byte_counts_as_one_character(spark):
    corrupted_df = spark.sql(
        "SELECT 1 AS doc_id, concat(string(X'FF'), 'token=12345678') AS text"
    )
    assert scan_secrets(corrupted_df).first().spans == [("assign", 1, 15)]


def test_query_counts_and_hashes_only_known_patterns(spark, tmp_path):
    docs_df = make_documents_df(
        spark, [(1, f"é token={HEX_KEY}", None), (2, None, None)]
    )
    docs_df.write.parquet(table_path(tmp_path, "documents"))
    pattern_spans = "assign:2:48,hex:8:48"
    assert collect_sorted_tuples(queries.secret_spans(spark, str(tmp_path))) == [
        (
            1,
            1,
            0,
            1,
            sha256(pattern_spans.encode()).hexdigest(),
            f"{pattern_spans},entropy_hex:8:48",
        ),
        (2, 0, 0, 0, sha256(b"").hexdigest(), ""),
    ]
