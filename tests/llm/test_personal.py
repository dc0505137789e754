import itertools
import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa

from factloom.llm.personal import Field, all_spans, field_spans, find_personal_data, learn_field, marginals, passes_luhn, pattern_spans

PLAIN = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def plain_spans(text: str) -> list[tuple]:
    def fits(kind: int, found: str) -> bool:
        digits = re.sub("[^0-9]", "", found)
        total = sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits)))
        return [True, all(int(p) <= 255 for p in found.split(".")) if kind == 1 else True, 16 <= len(digits) <= 19 and total % 10 == 0, 8 <= len(digits) <= 15][kind]

    return [(kind, *m.span()) for kind, pattern in enumerate(PLAIN) for m in re.finditer(pattern, text) if fits(kind, m[0])]


def test_patterns_equal_plain_ones_on_random_texts():
    random.seed(3)
    for alphabet in ["a.@-1 ", "0123456789 -", "+12 ().-\n", "19.2@é"]:
        for _ in range(4000):
            text = "".join(random.choices(alphabet, k=random.randint(0, 40)))
            assert pattern_spans(text) == plain_spans(text), text


def test_long_texts_take_little_time():
    for text in ["a" * 2_000_000, "1" * 2_000_000, "1." * 1_000_000, "+1" + " " * 1_000_000, "a.b@c" * 300_000]:
        pattern_spans(text)


def test_messages_are_exact_without_circles():
    generator = np.random.default_rng(4)
    field = Field(np.zeros((1, 3)), generator.normal(size=(3, 3)), generator.normal(size=(3, 3)))
    scores = generator.normal(size=(5, 3))
    follows, group = np.array([0, 1]), np.array([0, 1, 2, 2, 2])  # words 0-1-2 in a row; 2, 3 and 4 alike
    shares = np.zeros((5, 3))
    for *labels, hub in itertools.product(range(3), repeat=6):
        total = sum(scores[k, y] for k, y in enumerate(labels)) + sum(field.beside[labels[k], labels[k + 1]] for k in follows)
        shares[range(5), labels] += np.exp(total + sum(field.alike[labels[k], hub] for k in (2, 3, 4)))
    assert np.allclose(marginals(field, scores, follows, group), shares / shares.sum(axis=1, keepdims=True))


def invented_texts(count: int, seed: int) -> list[str]:
    """Texts with made-up personal data among words and harmless numbers."""
    random.seed(seed)

    def card() -> str:
        start = "".join(random.choices("0123456789", k=15))
        return next(start + d for d in "0123456789" if passes_luhn(start + d))

    def item() -> str:
        return random.choice([
            lambda: f"+1 ({random.randint(100, 999)}) 555-{random.randint(1000, 9999)}",
            lambda: f"name{random.randint(1, 99)}@mail{random.randint(1, 9)}.example.com",
            lambda: ".".join(str(random.randint(0, 255)) for _ in range(4)),
            card,
            lambda: f"version {random.randint(1, 9)}.{random.randint(0, 9)}",
            lambda: f"page {random.randint(1, 2000)}",
        ])()

    words = "the house of some other long day and we go there".split()
    return [" ".join(x for _ in range(8) for x in (*random.choices(words, k=4), item())) for _ in range(count)]


def test_other_spellings_are_found():
    field = learn_field(pa.array(invented_texts(300, 5)))
    texts = invented_texts(100, 6)
    changed = [re.sub(r"\+1 \(", "1 (", text) for text in texts]  # phone numbers that the pattern no longer knows
    hidden = [(k, m.start() - 1, m.end()) for k, text in enumerate(changed) for m in re.finditer(r"(?<=1 )\([0-9]{3}\) 555-[0-9]{4}", text)]
    added = field_spans(field, pa.array(changed), changed)
    caught = [any(kind == 3 and s < end and start < e for kind, s, e in added[k]) for k, start, end in hidden]
    assert len(hidden) > 50 and np.mean(caught) > 0.9
    harmless = [len(set(all_spans(pattern_spans(t), spans)) - set(pattern_spans(t))) for t, spans in zip(texts, field_spans(field, pa.array(texts), texts))]
    assert sum(harmless) <= 2


def test_documents(spark):
    texts = [None, "", "write to a@b.cd or ä.b@mail.example.com", "x " * 100_000 + "1.2.3.4", "1.2.3.4", "1.2.3.4", "300.2.3.4", "@ 5"] + invented_texts(40, 7)
    docs = spark.createDataFrame([(k, text, "0", 1) for k, text in enumerate(texts)], "doc_id long, text string, spans string, n_ip int")
    rows = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        known = plain_spans(text or "")
        written = [f"{('email', 'ip', 'card', 'phone')[kind]}:{start}:{end}" for kind, start, end in known]
        assert rows[k].base_sha256 == sha256(",".join(written).encode()).hexdigest()
        assert [rows[k].n_email, rows[k].n_ip, rows[k].n_card, rows[k].n_phone] == [sum(s[0] == kind for s in known) for kind in range(4)]
        assert set(written) <= set(rows[k].spans.split(",") if rows[k].spans else [])
    assert find_personal_data(docs.limit(0)).count() == 0
    assert find_personal_data(docs.where("doc_id < 2")).count() == 2
