"""Compare the built-in corpus jobs with reference implementations on the sample data."""

import base64
import hashlib
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from statistics import mean

import pyarrow.parquet as pq
import pytest

from basketry.llm import queries
from basketry.llm.ngram_model import QUANTUM
from basketry.llm.queries_sql import BOILERPLATE_LINES
from tests.llm.test_bpe import reference_encoding
from tests.llm.test_contamination import extract_terms
from tests.llm.test_near_duplicates import (
    connected_components,
    find_near_pairs,
    reference_fingerprint,
)
from tests.llm.test_ngram_model import ReferenceModel, tokenize
from tests.llm.test_passages import reference_report
from tests.llm.test_quality import reference_metrics
from tests.support import run_sql


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.001"


@pytest.fixture(scope="module")
def started(request, spark, folder):
    """Run `queries.<job>` concurrently for each selected `test_<job>` and yield the futures by test name."""
    test_names = [
        item.name for item in request.session.items if "started" in item.fixturenames
    ]

    def run_job(test_name):
        return getattr(queries, test_name.removeprefix("test_"))(
            spark, str(folder)
        ).collect()

    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {test_name: pool.submit(run_job, test_name) for test_name in test_names}


@pytest.fixture
def found(request, started):
    return started[request.node.name].result()


def table(folder, name):
    return pq.read_table(folder / f"{name}.parquet").to_pylist()


def load_texts(folder):
    return {row["doc_id"]: row["text"] for row in table(folder, "documents")}


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_ngram_scores(found, folder):
    texts = load_texts(folder)
    reference = ReferenceModel(
        [text for doc_id, text in texts.items() if assign_fold(doc_id, 7) != 2], 3, 1
    )
    assert {row.doc_id: row.held_out for row in found} == {
        doc_id: assign_fold(doc_id, 7) == 2 for doc_id in texts
    }
    for row in found:
        tokens = tokenize(texts[row.doc_id])[1:]
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum((token,) in reference.counts for token in tokens),
        )
        assert row.train_tokens == reference.total - len(reference.words) - 1
        assert row.base_score == pytest.approx(
            reference.score(texts[row.doc_id], 1), rel=1e-9
        )
        assert row.score == pytest.approx(
            reference.score(texts[row.doc_id], 3),
            abs=(row.n_tokens + 1) * 3 * QUANTUM / 2,
        )
    assert sum(row.score - row.base_score for row in found if row.held_out) > 0


def test_repeated_passages(found, folder):
    assert {row[:4] for row in found} == {
        row[:4] for row in reference_report(load_texts(folder).items(), 50)
    }


def test_document_languages(found, folder):
    languages = {row["doc_id"]: row["lang"] for row in table(folder, "documents")}
    assert {row.doc_id: row.held_out for row in found} == {
        doc_id: assign_fold(doc_id, 5) == 0 for doc_id in languages
    }
    assert (
        mean(row.lang_pred == languages[row.doc_id] for row in found if row.held_out)
        >= 0.9
    )
    assert all(0 <= row.score <= 1 for row in found)


def test_boilerplate_lines(found, folder):
    assert Counter(map(tuple, found)) == Counter(run_sql(folder, BOILERPLATE_LINES)[1])


def test_benchmark_overlap(found, folder):
    def extract_ngrams(text):
        words = extract_terms(text)
        return [tuple(words[start : start + 13]) for start in range(len(words) - 12)]

    ngrams_by_item = {
        str(row["item_id"]): set(extract_ngrams(row["text"]))
        for row in table(folder, "benchmark")
    }
    texts = load_texts(folder)
    benchmark_ngrams = set().union(*ngrams_by_item.values())
    assert len(found) == len(texts) and any(row.contaminated for row in found)
    for row in found:
        doc_ngrams, n_words = extract_ngrams(texts[row.doc_id]), len(
            extract_terms(texts[row.doc_id])
        )
        n_matched_words = len(
            {
                start + offset
                for start, ngram in enumerate(doc_ngrams)
                if ngram in benchmark_ngrams
                for offset in range(13)
            }
        )
        item_ids = sorted(
            item_id
            for item_id in ngrams_by_item
            if ngrams_by_item[item_id].intersection(doc_ngrams)
        )
        assert row[1:6] == (
            n_words,
            n_matched_words,
            len(item_ids),
            sha256(",".join(item_ids)),
            0 < n_words <= 20 * n_matched_words,
        )


def test_url_verdicts(found, folder):
    assert len(found) == len(table(folder, "pages"))
    policy = {
        "net/": "block",
        "example.net/en/": "allow",
        "example.com/de/": "block",
        "org/fr/": "allow",
    }
    assert {(row.rule, row.verdict) for row in found if row.rule} <= policy.items()
    for row in found:
        matching_rules = {
            host + path: verdict
            for host, path, verdict in queries.URL_LIST
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        }
        assert row.rule == max(matching_rules, key=len, default=None)
        assert row.verdict == matching_rules.get(
            row.rule, row.learned_verdict or "allow"
        )
    assert (
        mean(
            row.learned_verdict == row.verdict
            for row in found
            if row.rule and row.learned_rule
        )
        >= 0.9
    )


def test_simhash_groups(found, folder):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in load_texts(folder).items()
    }
    components = connected_components(
        fingerprints.values(), find_near_pairs(fingerprints.values(), 4)
    )
    assert {row[:3] for row in found} == {
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in components[fingerprint]
            ),
        )
        for doc_id, fingerprint in fingerprints.items()
    }


def test_archived_pages(found, folder):
    payloads = {row["page_id"]: row["html"].encode() for row in table(folder, "pages")}
    assert len(set(payloads.values())) == len(payloads)
    assert set(found) == {
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "response",
            None,
        )
        for page_id, payload in payloads.items()
    }


def test_document_quality(found, folder):
    assert {row[:7] for row in found} == {
        (doc_id, *reference_metrics(text))
        for doc_id, text in load_texts(folder).items()
    }
    labels = {row["doc_id"]: row["quality"] for row in table(folder, "labels")}
    assert (
        mean(
            row.kept == labels[row.doc_id]
            for row in found
            if row.doc_id in labels and not row.base_failed
        )
        > 0.95
    )


def test_token_round_trip(found, folder):
    texts = load_texts(folder)
    encoding = reference_encoding(queries.RANKS_FILE)
    token_ids_by_doc = {
        doc_id: encoding.encode_ordinary(text) for doc_id, text in texts.items()
    }
    assert set(found) == {
        (
            doc_id,
            len(token_ids),
            sha256(" ".join(map(str, token_ids))),
            sha256(texts[doc_id]),
        )
        for doc_id, token_ids in token_ids_by_doc.items()
    }
