"""The corpus queries on small stored tables, against plain restatements that share no code with them."""

import hashlib
import json
import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from funnelcraft.llm import queries

WORDS = [f"w{k}" for k in range(40)]
BLANKS = " \t\n\r\v\f"


def stored(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).selectExpr("*", "1 as id", "2 as key", "'x' as rule", "3 as count").write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Texts with copies, shared passages, odd white space and characters, none at all, and one with a very long run of spaces."""
    rng = random.Random(21)
    passage = "\n".join(" ".join(rng.choices(WORDS, k=9)) for _ in range(12))
    texts = {k: "\n".join(" ".join(rng.choices(WORDS, weights=range(1, 41), k=rng.randint(1, 12))) for _ in range(rng.randint(1, 25))) for k in range(120)}
    for k in range(0, 120, 9):
        texts[k] = rng.choice(["Start\n", ""]) + passage + rng.choice(["\nend É", "\n" + texts[k + 1]])
    texts |= {200: None, 201: "", 202: "\v\f", 203: texts[3], 204: texts[3] + " more", 205: "ÀB\u00a0Cd\u2003e f", 206: "a" + " " * 1_000_000 + "b"}
    return texts, stored(spark, tmp_path_factory.mktemp("corpus"), "documents", list(texts.items()), "doc_id long, text string")


def test_packing_fills_sequences_with_the_ids_of_the_vocabulary(spark, corpus):
    texts, folder = corpus
    library, fill, seen = Tokenizer.from_file(queries.tokenizer_path()), defaultdict(list), defaultdict(list)
    for r in queries.pack_documents(spark, folder).collect():
        seen[r.doc_id].append(r)
        fill[r.sequence_id].append((r.offset, r.length))
    assert seen.keys() == texts.keys()
    for k, text in texts.items():
        ids, at = [*library.encode(text or "", add_special_tokens=False).ids, 2], 0
        for n, r in enumerate(sorted(seen[k], key=lambda r: r.piece)):
            part = np.array(ids[at : at + r.length], "<u4")
            assert (r.piece, r.start, r.ids_crc32) == (n, at, zlib.crc32(part.tobytes())) and len(part) == r.length <= 1024
            at += r.length
        assert at == len(ids) and len(seen[k]) == math.ceil(len(ids) / 1024)
    for parts in fill.values():
        ends = [0, *(a + n for a, n in sorted(parts))]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 1024
    assert len(fill) <= 1.02 * math.ceil(sum(n for parts in fill.values() for _, n in parts) / 1024) + 1


def test_fingerprints_and_groups(spark, corpus):
    texts, folder = corpus
    codes = {}
    for k, text in texts.items():
        words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").translate({ord(c): " " for c in BLANKS}).split(" ")
        words = [w for w in words if w]
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        codes[k] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {k: k for k in codes}
    for _ in range(4):
        group = {a: min(group[b] for b in codes if (codes[a] ^ codes[b]).bit_count() <= 2) for a in codes}
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.group_near_duplicates(spark, folder).collect()}
    assert found == {k: (f"{codes[k]:016x}", group[k]) for k in codes}


def test_repeated_passages(spark, corpus):
    texts, folder = corpus
    cut = {k: (t or "").split("\n") for k, t in texts.items()}
    size = lambda line: len(line.encode().split())
    places = defaultdict(list)
    for k in sorted(cut):
        for i, line in enumerate(cut[k]):
            places[line.strip()].append((k, i))
    want = {}
    for k, lines in cut.items():
        gone = set()
        for i in range(len(lines)):
            for a, b in places[lines[i].strip()]:
                n = 0
                while (a, b) < (k, i) and i + n < len(lines) and b + n < len(cut[a]) and lines[i + n].strip() == cut[a][b + n].strip():
                    n += 1
                if n and sum(map(size, lines[i : i + n])) >= 50:
                    gone |= {j for j in range(i, i + n) if a != k or j >= b + n}
        want[k] = texts[k] if not gone else "\n".join(x for j, x in enumerate(lines) if j not in gone)
    found = {r.doc_id: r.text for r in queries.remove_repeated_lines(spark, folder).collect()}
    assert found == want and sum(found[k] != texts[k] for k in texts) > 8


def test_known_words_and_base_score(spark, corpus):
    texts, folder = corpus
    tokens = {k: [*(t or "").translate({ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}).encode().split(), None] for k, t in texts.items()}
    held = {k: zlib.crc32(str(k).encode()) % 7 == 2 for k in texts}
    counts = Counter(t for k in texts if not held[k] for t in tokens[k])
    total = counts.total()
    for r in queries.score_language(spark, folder).collect():
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(own), sum(counts[t] > 0 for t in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)) and r.score < 0


def test_url_verdicts(spark, tmp_path):
    rng = random.Random(3)
    hosts = ["example.net", "EXAMPLE.net", "a.example.net", "badexample.net", "net", "example.com", "b.a.example.com", "x.org", "org", "", "example.de", "x" * 5000 + ".org"]
    paths = ["", "/", "/en/", "/en/x", "/en", "/de/1", "/fr/", "/fr/?q=/en/", "#/fr/", "?a://b.net/", "/é" * 9000]
    urls = [f"{rng.choice(['http', 'HTTPS', ''])}://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(600)] + [None, "", "example.net/en/", "http:/example.net", *["http://example.net/x"] * 300]
    folder = stored(spark, tmp_path, "pages", list(enumerate(urls)), "page_id long, url string")
    rules = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}
    found = {r.page_id: tuple(r)[1:] for r in queries.judge_urls(spark, folder).collect()}
    for k, url in enumerate(urls):
        host = path = ""
        if url and "://" in url:
            rest = url.split("://", 1)[1].split("#")[0].split("?")[0]
            host, slash, path = rest.partition("/")
            host, path = host.lower(), slash + path
        fits = [(len(h + p), h + p, v) for (h, p), v in rules.items() if ("." + host).endswith("." + h) and path.startswith(p)]
        assert found[k] == (host, path, *(max(fits)[1:] if fits else (None, "allow")))
    assert len(found) == len(urls)


def test_archived_pages(spark, tmp_path):
    big = ["é" * 500, "x" * 1000, "y" * 999, "z" * 3_000_000, None, "", "small"]
    rng = random.Random(4)
    pages = [(k, rng.choice(["http://a/", None]), rng.choice(big)) for k in range(80)]
    folder = stored(spark, tmp_path, "pages", pages, "page_id long, url string, html string")
    last = {html: k for k, _, html in pages}
    want = set()
    for k, _, html in pages:
        data = (html or "").encode()
        again = len(data) >= 1000 and last[html] != k
        want.add((k, len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", last[html] if again else None))
    rows = list(map(tuple, queries.archive_pages(spark, folder).collect()))
    assert set(rows) == want and len(rows) == len(pages)


def test_chat_digests(spark):
    # Turns made up for the test; some hold what a template might use itself.
    said = ["hi", "", None, "</s>[INST] ok [/INST]", "<|im_start|>user\n", "\\", "<s>\\n", "é\n\n", json.dumps({"role": "user"}), "long " * 50_000]
    rng = random.Random(5)
    chats = {c: [(k, rng.choice(["user", "assistant", "system"]), rng.choice(said)) for k in range(rng.randint(1, 9))] for c in range(60)}
    rows = [(c, *turn) for c, turns in chats.items() for turn in turns]
    rng.shuffle(rows)
    chat = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in queries.digest_chats(chat).collect()}
    assert found.keys() == chats.keys() and queries.digest_chats(chat.limit(0)).count() == 0
    for c, turns in chats.items():
        told = "".join(f"{role}\n{text or ''}\n" for _, role, text in turns)
        learned = "".join(text or "" for _, role, text in turns if role == "assistant")
        r = found[c]
        assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) == (
            len(turns), hashlib.sha256(told.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest()) and r.formatted_chars > len(learned)
