"""Secret scans against a plain scan. All credentials are made up for these tests."""

import hashlib
import random
import re
import string

import pytest

from sensorlake.llm import secrets

random.seed(13)
PATTERNS = [(re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), lambda m: len(m[1]) >= 6),
            (re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20), (re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 24)]
WORDS = ("summer holiday report annual meeting notes budget draft final version picture family garden project invoice "
         "customer service request update weekly schedule").split()


def key(alphabet: str, length: int) -> str:
    return "".join(random.choices(alphabet, k=length))


def ordinary_name() -> str:
    name = ""
    while len(name) < 20:
        name += random.choice(WORDS) + random.choice("-_/")
    return random.choice([name + "2019", name.title() + "v2", name[:-1], name.replace("_", "")])


@pytest.fixture(scope="module")
def texts():
    """Keys of every kind between words, many in some texts, next to other letters and to each other."""
    def secret():
        return random.choice([
            lambda: random.choice(["password", "API_KEY", "token", "Secret'"]) + random.choice([" = ", ":", "='"]) + key(string.ascii_letters, random.randint(3, 30)),
            lambda: "AKIA" + key(string.ascii_uppercase + string.digits, random.randint(10, 20)), lambda: key("0123456789abcdef", random.randint(20, 40)),
            lambda: key(string.ascii_letters + string.digits + "+/", 40), ordinary_name])()
    rows = [None, "", "é" * 30, "token=" * 9, "password=abcdef " * 5000]
    return rows + [" ".join(random.choice([secret, lambda: random.choice(WORDS), lambda: "𝒳é"])() for _ in range(random.randint(0, 12))) for _ in range(600)]


def test_known_forms_match_a_plain_scan(spark, tmp_path, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for r in secrets.secret_scan(spark, str(tmp_path)).collect():
        spans = sorted((m.start(), kind, m.end()) for kind, (pattern, valid) in enumerate(PATTERNS)
                       for m in pattern.finditer(texts[r.doc_id] or "") if valid(m))
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[1] == kind for s in spans) for kind in range(3)]
        listed = [f"{secrets.KINDS[kind]}:{start}:{stop}" for start, kind, stop in spans]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [s for s in r.spans.split(",") if s and not s.startswith("random")] == listed


def test_random_tokens_are_found_and_ordinary_names_left(spark):
    """Every kind of key is found, also without digits; few ordinary names are reported."""
    alphabets = [string.ascii_letters, string.ascii_lowercase, string.ascii_letters + string.digits + "-_", string.ascii_lowercase + string.digits]
    rows = [(k, key(alphabets[k % 4], random.choice([24, 32, 40]))) for k in range(1200)] + [(k, ordinary_name()) for k in range(2000, 3200)]
    found = secrets.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")).where("size(spans) > 0")
    reported = [r.doc_id for r in found.select("doc_id").collect()]
    for kind in range(4):
        assert sum(k < 2000 and k % 4 == kind for k in reported) >= 0.9 * 300
    assert sum(k >= 2000 for k in reported) <= 0.05 * len(reported)


def test_a_single_key_is_found_and_other_columns_stay(spark):
    rows = [(1, "the key is wJalrXUtnFEMIbK7MDENGbPxRfiCYz now", "a", 1), (2, "annual-meeting-notes-2019-final", "b", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, known int")
    masked = sorted(map(tuple, secrets.redact_secrets(docs, keep=["doc_id", "spans", "known"]).collect()))
    assert masked == [(1, "a", 1, "the key is [SECRET] now"), (2, "b", 2, rows[1][1])]
