"""Every credential here is made up for the test."""

import random
import re
import string
from hashlib import sha256

from hireloom.llm.reports import secret_report
from hireloom.llm.secret_scan import (
    SENSITIVE_KEYWORD_PATTERN,
    PrimedCompressor,
    find_frequent_identifiers,
    build_identifier_dictionary,
    compute_novelty,
    scan_secrets,
)
from tests.llm.corpora import collect_by_doc_id, corpus, generate_text

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_secrets_by_pattern(text: str) -> list[tuple[str, int, int]]:
    matches = [
        *(
            (m.start(), 0, m.end())
            for m in re.finditer(f"(?ai){ASSIGNMENT_PATTERN}", text)
            if m[2][11:]
        ),
        *(
            (m.start(), 1, m.end())
            for m in re.finditer("AKIA[A-Z0-9]+", text)
            if m[0][17:]
        ),
        *((m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if m[0][15:]),
    ]
    return [
        (("assign", "access", "hex")[kind], start, end)
        for start, kind, end in sorted(matches)
    ]


def random_key(seed: int, length: int) -> str:
    return "7" + "".join(
        random.Random(seed).choices(string.ascii_letters + "0123456789", k=length)
    )


def test_pattern_detections_match_reference_regexes(spark):
    rng = random.Random(0)
    parts = ["Token", "API_KEY'", "toKen", "ſecret", " = ", ":", '"']
    parts += ["AKIA", "ZZ12345", "abcdef01", "é🌿"]
    weights = [2, 1, 1, 1, 2, 2, 1, 1, 3, 4, 1]
    texts = ["".join(rng.choices(parts, weights, k=60)) for _ in range(200)]
    texts.append(f"{generate_text(300_000, 1, 'es')} passwd:{'x' * 1_000_000}")
    rows = collect_by_doc_id(scan_secrets(corpus(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert [
            tuple(s) for s in rows[doc_id].secrets if s.kind != "novel"
        ] == find_secrets_by_pattern(text)


def test_detects_random_strings_in_sensitive_contexts(spark):
    templates = [
        "Authorization: Bearer {}",
        "client.sign(private_key='{}')",
        "postgres://admin:{}@db.example.com/main",
        generate_text(200, 1) + " my password is {} thanks " + generate_text(200, 2),
    ]
    cases = [
        (template, random_key(n, 15 + n)) for template in templates for n in range(25)
    ]
    rows = collect_by_doc_id(
        scan_secrets(corpus(spark, [template.format(key) for template, key in cases]))
    )
    for doc_id, (template, _) in enumerate(cases):
        assert [secret.kind for secret in rows[doc_id].secrets] == ["novel"]
        assert rows[doc_id].redacted == template.format("[REDACTED]")


def test_detects_keys_of_any_alphabet_near_sensitive_keywords(spark):
    rng = random.Random(1)
    alphanumeric = string.ascii_letters + string.digits
    templates = [
        ("Bearer {}", string.ascii_lowercase),
        ("Bearer {}", string.ascii_uppercase),
        (
            "The password for the staging database in the Frankfurt region is now {}",
            alphanumeric,
        ),
        ("{} is my token", alphanumeric),
        ("api_key:\n\n  {}", alphanumeric),
        (
            "-----BEGIN PRIVATE KEY-----\nVersion: 1\n\n{}\n-----END PRIVATE KEY-----",
            alphanumeric + "+/",
        ),
    ]
    cases = [
        (t, "".join(rng.choices(alphabet, k=32)))
        for t, alphabet in templates
        for _ in range(40)
    ]
    rows = collect_by_doc_id(
        scan_secrets(corpus(spark, [template.format(key) for template, key in cases]))
    )
    assert [rows[n].redacted for n in sorted(rows)] == [
        t.format("[REDACTED]") for t, _ in cases
    ]


def test_detects_keys_repeated_within_a_document(spark):
    templates = [
        "curl -H 'Authorization: Bearer {0}' /a\ncurl -H 'Authorization: Bearer {0}' /b",
        "token={0} is then sent as Bearer {0}",
        "-----BEGIN PRIVATE KEY-----\n{0}\n-----END PRIVATE KEY-----\n\n" * 2,
        "session {0} refused\n" * 100,
        "the secret {0} is also in v2/{0}",
    ]
    cases = [(template, random_key(n, 31)) for template in templates for n in range(10)]
    rows = collect_by_doc_id(
        scan_secrets(corpus(spark, [template.format(key) for template, key in cases]))
    )
    expected = [
        template.replace("v2/", "").format("[REDACTED]") for template, _ in cases
    ]
    assert [rows[n].redacted for n in sorted(rows)] == expected


def test_redacts_detected_keys_on_non_sensitive_lines(spark):
    templates = [
        'value = "{0}"\n\nAuthorization: Bearer {0}',
        "Authorization: Bearer {0}\nAccept: */*\n\nThe server refused {0}.",
        "sent {0}\n\n" + generate_text(1000, 3) + "\n\nmy password is {0}",
    ]
    # One of these occurrences straddles the context window boundary.
    templates += ["{0}\n" + " " * gap + "\nBearer {0}" for gap in range(460, 520, 12)]
    cases = [(template, random_key(n, 31)) for template in templates for n in range(10)]
    rows = collect_by_doc_id(
        scan_secrets(corpus(spark, [template.format(key) for template, key in cases]))
    )
    assert [rows[n].redacted for n in sorted(rows)] == [
        t.format("[REDACTED]") for t, _ in cases
    ]


def test_novel_spans_match_brute_force(spark):
    rng = random.Random(2)
    compressor = PrimedCompressor(build_identifier_dictionary([]))
    parts = ["token", "é🌿", "\n", "\n\n", "configuration_path", None]
    texts = [
        " ".join(
            part or random_key(rng.random(), 19) for part in rng.choices(parts, k=30)
        )
        for _ in range(60)
    ]
    rows = collect_by_doc_id(scan_secrets(corpus(spark, texts), identifiers=[]))
    n_unreported = 0
    for doc_id, text in enumerate(texts):
        context_pattern = (
            rf"(?m)^(?=(.*(?:{SENSITIVE_KEYWORD_PATTERN}).*\s*(?:.*\S.*\n?)*))"
        )
        sensitive_positions = {
            pos for m in re.finditer(context_pattern, text) for pos in range(*m.span(1))
        }
        spans = [m.span() for m in re.finditer(r"\S{12,}", text)]
        novel_spans = [
            span for span in spans if compute_novelty(compressor, text, *span) >= 0.7
        ]
        reported_spans = [
            (s.start, s.end) for s in rows[doc_id].secrets if s.kind == "novel"
        ]
        assert reported_spans == [
            span for span in novel_spans if span[0] in sensitive_positions
        ]
        n_unreported += len(novel_spans) - len(reported_spans)
    assert n_unreported > 50


def test_ignores_identifiers_placeholders_and_prose(spark):
    texts = [
        None,
        "",
        f"see {random_key(1, 30)} for more",
        f"the signing key is below\nREDACTED\n\nsee {random_key(2, 30)} for more",
        "Authorization: Bearer YOUR_ACCESS_TOKEN_HERE",
        "Authorization: Bearer 0000-0000-0000-0000-0000",
        "private_key = load(production_certificate_path_2)",
        "zq9_vault_x7_loader = make()\nzq9_vault_x7_loader.open()\nsign_key(zq9_vault_x7_loader)",
        "The secret of internationalization is straightforwardness.",
    ]
    rows = collect_by_doc_id(scan_secrets(corpus(spark, texts)))
    assert [(rows[n].secrets, rows[n].redacted) for n in rows] == [
        ([], texts[n]) for n in rows
    ]


def test_overlapping_secrets_share_one_redaction_marker(spark):
    row = scan_secrets(corpus(spark, ['é token = "0123456789abcdef01" é'])).first()
    assert [tuple(secret) for secret in row.secrets] == [
        ("assign", 2, 29),
        ("hex", 11, 29),
    ]
    assert row.redacted == 'é token = "[REDACTED]" é'


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    text = "🌿 Api_Key': 'AKIAMADEUP00000000' my_token=0123456789abcdef passwd=short"
    corpus(spark, [text]).write.parquet(str(tmp_path / "documents.parquet"))
    serialized_spans = "assign:2:31,access:13:31,assign:36:58,hex:42:58"
    digest = sha256(serialized_spans.encode()).hexdigest()
    assert tuple(secret_report(spark, str(tmp_path)).first()) == (
        0,
        2,
        1,
        1,
        digest,
        serialized_spans,
    )


def test_learns_identifiers_but_not_keys_from_corpus(spark):
    text = f"token(quokka_juxtapose_v2, {random_key(3, 30)}) quokka_juxtapose"
    identifiers = find_frequent_identifiers(
        corpus(spark, [text, text, "token other_name"])
    )
    assert identifiers == ["quokka_juxtapose"]
    baseline, corpus_primed = (
        PrimedCompressor(build_identifier_dictionary(names))
        for names in ([], identifiers)
    )
    assert (
        compute_novelty(corpus_primed, text[:26], 6, 25)
        < 0.7
        < compute_novelty(baseline, text[:26], 6, 25)
    )


def test_secret_report_on_sample_data(spark, sample_dir, sample_docs):
    rows = collect_by_doc_id(secret_report(spark, sample_dir))
    for doc in sample_docs:
        matches = find_secrets_by_pattern(doc["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in matches
        )
        counts = [
            sum(kind == m[0] for m in matches) for kind in ("assign", "access", "hex")
        ]
        digest = sha256(serialized_spans.encode()).hexdigest()
        assert tuple(rows[doc["doc_id"]]) == (
            doc["doc_id"],
            *counts,
            digest,
            serialized_spans,
        )
