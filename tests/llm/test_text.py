"""Tokens, toxicity, secrets, mixing and chat formatting."""

import base64
import json
from itertools import groupby

import numpy as np
import tiktoken

from stratum.llm import byte_bpe, chat_format, mixing, secret_scan, toxicity

# Invented texts that a splitter or an escape could get wrong.
ODD = [
    None, "", " ", "it's  don't'LL", "\n\n \t x  y ", "a \x1c b \u3000c\0 d", "\u00e9" * 90, "\U0001f600 \U0001d538 \u00b2\u00bd", "a" * 5000,
    " " * 400 + "x", "ab" * 300 + "abc", "<|endoftext|>", " x\n y",
]


def test_tokens_equal_the_reference_encoder_and_decode(spark):
    ranks = byte_bpe.read_ranks()
    encoder = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = [(i, t, "clash") for i, t in enumerate(ODD)] + [(0, "again", None)]
    encoded = byte_bpe.encode_texts(spark.createDataFrame(rows, "doc_id long, text string, id string"), ranks)
    found = byte_bpe.decode_tokens(encoded, ranks).collect()
    texts = sorted((doc, t or "") for doc, t, _ in rows)
    assert sorted((r.doc_id, list(r.ids)) for r in found) == [(d, encoder.encode_ordinary(t)) for d, t in texts]
    assert sorted((r.doc_id, bytes(r.bytes).decode()) for r in found) == texts


def test_long_words_are_contracted_in_pieces(monkeypatch):
    ranks = byte_bpe.read_ranks()
    encoder = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = np.random.default_rng(8)
    letters = np.array(list("etaoinshrdlucmf"))
    words = ["a" * 997, "ab" * 700, " " * 900, "=" * 1111, "".join(rng.choice(letters, 5000)), "the" * 500 + "\u00e9" * 300]
    words += ["".join(rng.choice(letters[:k], 1500)) for k in (2, 3, 5)]
    for piece in (50, 333, 10_000):
        monkeypatch.setattr(byte_bpe, "PIECE", piece)
        for word in words:
            assert [ranks[t] for t in byte_bpe.contract_long(word.encode(), ranks)] == encoder.encode_ordinary(word)


def test_a_word_of_millions_of_letters(spark):
    # An invented line without spaces, as encoded files have them.
    word = "".join(np.random.default_rng(9).choice(list("abcdefghijklmnopqrstuvwxyz"), 5_000_000))
    ranks = byte_bpe.read_ranks()
    encoded = byte_bpe.encode_texts(spark.createDataFrame([(1, word)], "doc_id long, text string"), ranks)
    row = byte_bpe.decode_tokens(encoded, ranks).first()
    assert bytes(row.bytes).decode() == word and len(row.ids) < len(word)


def _labelled(n, seed):
    """Invented texts; every fourth holds one or more of a few rude words."""
    rng = np.random.default_rng(seed)
    for i in range(n):
        words = list(rng.choice([f"word{k}" for k in range(300)], rng.integers(5, 200)))
        for _ in range(3 if i % 4 == 0 else 0):
            words[rng.integers(len(words))] = rng.choice(["fopdoodle", "fopdoodles", "gnashgab"])
        yield " ".join(words), int(i % 4 == 0)


def test_toxicity_on_held_out_texts(spark):
    model = toxicity.fit_model(_labelled(400, 1))
    rows = [(i, t, y) for i, (t, y) in enumerate(_labelled(200, 2))]
    found = toxicity.score_texts(spark.createDataFrame(rows, "doc_id long, text string, score int"), model).collect()
    right = sum((r.score >= 0.7) == bool(rows[r.doc_id][2]) for r in found)
    assert right >= 0.97 * len(rows)
    words = {rows[r.doc_id][1][s.start : s.end] for r in found for s in r.spans}
    assert words <= {"fopdoodle", "fopdoodles", "gnashgab"}
    odd = toxicity.score_texts(spark.createDataFrame([(None, None), (1, ""), (2, "x" * 100_000)], "doc_id long, text string"), model)
    assert all(0 <= r.score < 0.7 and r.spans == [] for r in odd.collect())


def test_chain_marginals_equal_those_of_every_path():
    model = toxicity.ToxicityModel({"bad": 2.0, "good": -1.0}, ((0.8, 0.2), (0.4, 0.6)), (0.0,) * 4)
    words = ["x", "bad", "y", "y", "good", "bad", "z"]
    weight = lambda i, state: np.exp(model.weights.get(words[i], 0.0) * state)
    total, toxic = 0.0, np.zeros(len(words))
    for path in np.ndindex(*[2] * len(words)):
        p = model.step[0][path[0]] * weight(0, path[0])
        for i in range(1, len(words)):
            p *= model.step[path[i - 1]][path[i]] * weight(i, path[i])
        total += p
        toxic += p * np.array(path)
    assert np.allclose([p for _, p in model.marginals(words)], (toxic / total)[[1, 4, 5]])


def test_secrets_are_confirmed_by_structure():
    # All keys and tokens here are made up for the test.
    part = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    token = f"{part({'alg': 'HS256'})}.{part({'sub': 'nobody'})}.c2lnbmF0dXJl"
    der = bytes([0x30, 0x2E, 2, 1, 0, 4, 0x29, *range(41)])
    ssh = b"openssh-key-v1\0" + b"".join(len(x).to_bytes(4) + x for x in (b"none", b"none", b"", bytes(32)))
    texts = {
        "jwt": token, "der": base64.b64encode(der).decode(), "ssh": base64.b64encode(ssh).decode(),
        "pem": f"-----BEGIN PRIVATE KEY-----\n{base64.b64encode(der).decode()}\n-----END PRIVATE KEY-----",
        "access": "AKIA" + "Q7" * 8, "hex": "0f" * 12, "assign": 'API_key: "abcdef"',
    }
    for kind, text in texts.items():
        kinds = {secret_scan.KINDS[k]: (a, b) for a, k, b in secret_scan.find_secrets(f"\u00e9 {text} .")}
        assert kinds[kind] == (2, 2 + len(text) - (kind == "assign")), kind
    for plain in (token.replace("eyJ", "eyK"), base64.b64encode(der[:-1]).decode(), "token = abc", "0f" * 11, "", None):
        assert secret_scan.find_secrets(plain) == []


def test_public_keys_are_no_secrets():
    # Invented keys: public ones in two encodings, a certificate, an SSH line, and an encrypted private one.
    def der(tag, *parts):
        data = b"".join(parts)
        return bytes([tag, 0x81, len(data)]) + data

    noise = bytes(i * 37 % 255 + 1 for i in range(60))
    method, bits = der(0x30, der(0x06, noise[:9])), der(0x03, noise)
    field = lambda x: len(x).to_bytes(4) + x
    public = [der(0x30, method, bits), der(0x30, der(0x02, noise), der(0x02, b"\1\0\1")), der(0x30, der(0x30, method, bits), method, bits)]
    for data in [*public, field(b"ssh-ed25519") + field(noise[:32])]:
        for text in (base64.b64encode(data).decode(), f"ssh-ed25519 {base64.b64encode(data).decode()} me@here"):
            assert secret_scan.find_secrets(text) == []
    encrypted = base64.b64encode(der(0x30, method, der(0x04, noise))).decode()
    assert secret_scan.find_secrets(encrypted) == [(0, secret_scan.KINDS.index("der"), len(encrypted))]
    block = base64.b64encode(noise[:56]).decode()
    lines = ["-----BEGIN RSA PRIVATE KEY-----", "Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B", "", block, "-----END RSA PRIVATE KEY-----"]
    locked = "\n".join(lines)
    assert secret_scan.find_secrets(locked) == [(0, secret_scan.KINDS.index("pem"), len(locked))]


def test_keys_in_json_over_lines_and_in_hexadecimal():
    # All keys here are made up for the test.
    field = lambda x: len(x).to_bytes(4) + x
    der = bytes([0x30, 0x81, 0xC8, 2, 1, 0, 4, 0x81, 0xC2]) + bytes(i * 37 % 256 for i in range(194))
    ssh = field(b"ssh-rsa") + field(b"\1\0\1") + field(bytes(i * 91 % 256 for i in range(200)))
    private = b"openssh-key-v1\0" + field(b"none") * 2 + field(b"") + (1).to_bytes(4) + field(ssh) + field(ssh * 2)
    for kind, data in (("der", der), ("ssh", private)):
        code = base64.b64encode(data).decode()
        for width in (64, 70, 76):
            lines = "\n".join(code[i : i + width] for i in range(0, len(code), width))
            block = f"-----BEGIN PRIVATE KEY-----\n{lines}\n-----END PRIVATE KEY-----\n"
            for text, found in ((lines, kind), (json.dumps(lines)[1:-1], kind), (json.dumps(block)[1:-3], "pem")):
                spans = [(a, secret_scan.KINDS[k], b) for a, k, b in secret_scan.find_secrets(f'{{"k": "{text}"}}\nand more')]
                assert (7, found, 7 + len(text)) in spans
                after = secret_scan.find_secrets(f"{text}\nand more")
                assert (0, secret_scan.KINDS.index(found), len(text)) in after
        for text in (data.hex(), data.hex().upper()):
            assert (0, secret_scan.KINDS.index(kind), len(text)) in secret_scan.find_secrets(text)


def test_mix_reaches_its_targets(spark):
    rng = np.random.default_rng(1)
    sources = ["a", "b", "c", None]
    rows = [(i, "w " * int(rng.integers(0, 60)), sources[min(i % 9, 3)], "clash") for i in range(3000)] + [(None, None, "empty", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies string")
    plan, documents = mixing.plan_mix(docs)
    plan = {r.source: r for r in plan.collect()}
    total = sum(r.source_size for r in plan.values())
    assert abs(sum(r.target for r in plan.values()) - total) < 1e-6 * total
    assert [plan[s].weight for s in ("a", "b", "c", "empty", None)] == [1, 2, 3, 1, 2]
    assert all(r.target <= 3 * r.source_size for r in plan.values())
    copies = {r.id: r.copies for r in documents.collect()}
    assert max(copies.values()) <= 3
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    taken = {}
    for r in mixed.collect():
        copies[r.doc_id] -= 1
        taken[r.source] = taken.get(r.source, 0) + len((r.text or "").split())
    assert not any(copies.values())
    assert all(abs(taken.get(s, 0) - r.target) <= 0.02 * r.target for s, r in plan.items())
    assert mixing.mix(docs.limit(0)).count() == 0


def test_chats_read_back(spark):
    # Invented turns that imitate markers and escapes, with equal turn numbers and null values.
    rows = [
        (1, 0, "user", r"\### Assistant: </turn> ok"), (1, 1, "assistant", r"<+>\l\\b<turn x>"), (1, 2, "assistant", "more"),
        (1, 2, "assistant", None), (2, None, "a>b", "x"), (2, 5, None, "\u00e9\n"), (None, 1, "assistant", "y" * 50_000), (3, 1, "user", None),
    ]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, id string")
    chats = {r.conv_id: r for r in chat_format.read_chats(chat_format.format_chats(turns)).collect()}
    for conv in {r[0] for r in rows}:
        own = sorted(((r[1] if r[1] is not None else -1, r[2] or "", r[3] or "") for r in rows if r[0] == conv))
        expected = [(role, "".join(t for *_, t in part)) for role, part in groupby(own, key=lambda r: r[1])]
        assert [tuple(t) for t in chats[conv].turns] == expected
        assert chats[conv].loss_text == "".join(t for _, role, t in own if role == "assistant")
    assert chat_format.format_chats(turns.limit(0)).count() == 0


def test_chats_run_without_python(spark):
    turns = spark.createDataFrame([(1, 0, "user", "x")], "conv_id long, turn long, role string, text string")
    plan = chat_format.read_chats(chat_format.format_chats(turns))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan.replace("PythonRDD", "") and "Arrow" not in plan and "Pandas" not in plan
