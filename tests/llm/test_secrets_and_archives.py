import base64
import gzip
import hashlib
import json
import os
import shutil
import re
import time

from tablesmith.llm import secret_scan, warc


def der(tag, content):
    size = len(content)
    return bytes([tag]) + (bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2, "big")) + content


# Made up for the tests: bytes with the structure of keys, and a token that signs nothing.
NUMBER = lambda i: der(2, bytes([1 + i]) * 60)
RSA = der(0x30, der(2, b"\0") + b"".join(NUMBER(i) for i in range(8)))
WRAPPED = der(0x30, der(2, b"\0") + der(0x30, der(6, b"\x2a\x86\x48")) + der(4, RSA))
OPENSSH = secret_scan.SSH_MAGIC + b"\0\0\0\4none\0\0\0\4none\0\0\0\0\0\0\0\1" + b"k" * 60
encode = lambda d: base64.urlsafe_b64encode(json.dumps(d).encode()).decode().rstrip("=")
TOKEN = f"{encode({'alg': 'HS256', 'typ': 'JWT'})}.{encode({'sub': 'nobody'})}.c2lnbmVk"


def kinds(text):
    return [k for k, _, _ in secret_scan.find_secrets(text)]


def test_keys_are_confirmed_by_structure():
    for key in (RSA, WRAPPED, OPENSSH):
        text = base64.b64encode(key).decode()
        folded = "\n".join(text[i : i + 64] for i in range(0, len(text), 64))
        assert "key" in kinds(f"-----BEGIN KEY-----\n{folded}\n-----END KEY-----") and "key" in kinds(text)
        assert "key" in kinds(key.hex())
        assert "key" not in kinds(base64.b64encode(key[:-9]).decode()) or key is OPENSSH
    assert "key" not in kinds(base64.b64encode(bytes(range(200))).decode())


def test_keys_are_found_in_every_layout():
    # Made up like the keys above, with all its parts in place.
    openssh = secret_scan.SSH_MAGIC + b"\0\0\0\4none\0\0\0\4none\0\0\0\0\0\0\0\1" + b"\0\0\0\x33" + b"p" * 51 + b"\0\0\0\x90" + b"k" * 144
    for key in (RSA, WRAPPED, openssh):
        text = base64.b64encode(key).decode()
        lines = [text[i : i + 64] for i in range(0, len(text), 64)]
        escaped = json.dumps({"private": "-----BEGIN KEY-----\n" + "\n".join(lines) + "\n-----END KEY-----\n"})
        indented = "key: |\n    -----BEGIN KEY-----\n" + "".join(f"    {line}\n" for line in lines) + "    -----END KEY-----\n"
        quoted = "\n".join(f'  "{line}\\n"' for line in lines)
        bare = "\n".join(lines).rstrip("=") + "\nNext line of text"
        for layout in (escaped, json.dumps(escaped), escaped.replace("/", "\\/"), indented, indented.replace("\n", "\r\n"), quoted, bare):
            spans = [layout[a:b] for k, a, b in secret_scan.find_secrets(layout) if k == "key"]
            assert len(spans) == 1
            assert spans[0].startswith(text[:12]) and spans[0].rstrip("=").endswith(text.rstrip("=")[-3:])
    assert secret_scan.without_secrets(bare).endswith("[secret]\nNext line of text")


def test_tokens_are_confirmed_by_their_header():
    found = secret_scan.find_secrets(f"é see {TOKEN}.")
    assert [(k, f"é see {TOKEN}."[a:b]) for k, a, b in found] == [("token", TOKEN)]
    assert kinds(f"{encode({'typ': 'none'})}.abc.def") == [] and kinds("eyJhbGci.abc.def") == []


def plain_matches(text):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(secret_scan.KINDS[k], a, b) for a, k, b in sorted(found)]


# Invented credentials.
SECRETS = [
    None, "", "nothing here", 'Password = "hunter22" and api_key:abcdef', "token: abc", "secret=secret=abcdef", "tokentoken:  x.y/z+1", "AKIA" + "A" * 15, "AKIA" + "B7" * 10,
    "AKIA1AKIA" + "C" * 20, "中文 passwd='geheim99' " + "0f" * 12, "0123456789abcdef" * 3 + "G", "x " * 100_000 + "secret:longlong", "PASSWD\t=abcdefg", "apikey=aKabcdefgh",
]


def test_tokens_are_found_behind_long_runs_in_linear_time():
    token = "eyJhbGciOiJIUzI1NiJ9.e30.c2ln"  # made up for the test
    run = "eyJ" * 350_000
    text = f"{run} {run}. {token} eyJ.{token} {run}"
    began = time.process_time()
    found = [text[a:b] for kind, a, b in secret_scan.find_secrets(text) if kind == "token"]
    assert found == [token, token] and time.process_time() - began < 5
    nested = base64.urlsafe_b64encode(b'{"a":' * 100_000).decode()
    assert not secret_scan.names_algorithm(nested)


def test_formal_kinds_equal_the_patterns(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(SECRETS)] + [(None, "token=abcdef", "x"), (3, "again", "x")], "doc_id long, text string, secrets string")
    rows = secret_scan.scan_secrets(docs).collect()
    assert len(rows) == len(SECRETS) + 2
    for r in rows:
        if r.doc_id not in (None, 3):
            assert [tuple(s) for s in r.secrets if s.kind in ("assign", "access", "hex")] == plain_matches(SECRETS[r.doc_id] or "")
    assert secret_scan.scan_secrets(docs.limit(0)).count() == 0


def test_redaction_keeps_the_rest():
    assert secret_scan.without_secrets("a password=abcdefgh, b") == "a [secret], b"
    assert secret_scan.without_secrets("plain") == "plain"
    assert secret_scan.without_secrets(f"token={'0a' * 20} end") == "[secret] end"


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_archives_round_trip_over_segments(spark, scratch):
    pages = ["<p>hello</p>", "", None, "é中😀" * 20_000, "<p>hello</p>", "a\r\n\r\nWARC/1.1\r\n0\r\n\r\n", "x" * warc.CHUNK_BYTES, "x" * warc.SEGMENT_BYTES * 3, "\n", "<p>hello</p>"]
    rows = [(i, None if i == 4 else f"http://a.example/{i} b", t, "x") for i, t in enumerate(pages)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, payload string").repartition(3), f"{scratch}/w")
    got = {int(r.page_id): r for r in warc.read_archives(spark, f"{scratch}/w").collect()}
    assert sorted(got) == list(range(len(pages)))
    for i, html in enumerate(pages):
        first = next(j for j, other in enumerate(pages) if (other or "") == (html or ""))
        r = got[i]
        assert r.complete and r.payload_bytes == len((html or "").encode()) and r.payload_digest == digest(html)
        assert (r.record_type, r.refers_to) == (("response", None) if first == i else ("revisit", str(first)))
        assert r.payload is None if first != i else bytes(r.payload).decode() == (html or "")


def test_missing_segments_are_told(spark, scratch):
    page = spark.createDataFrame([(1, "u", "abc" * 40_000)], "page_id long, url string, html string")
    warc.write_archives(page, f"{scratch}/w")
    records = [r for f in os.listdir(f"{scratch}/w") if f.endswith(".gz") for r in gzip.open(f"{scratch}/w/{f}").read().split(b"\r\n\r\nWARC/1.1\r\n")]
    assert len(records) > 2
    os.mkdir(f"{scratch}/damaged")
    with gzip.open(f"{scratch}/damaged/a.gz", "wb") as out:
        out.write(b"\r\n\r\nWARC/1.1\r\n".join([records[0], *records[2:]]))
    (row,) = warc.read_archives(spark, f"{scratch}/damaged").collect()
    assert not row.complete and row.payload is None


def test_archives_of_repeated_ids_and_no_pages(spark, scratch):
    rows = [(1, "u", "a"), (1, "u", "a"), (None, "u", "a"), (2, "u", "b")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/w")
    got = sorted(((r.page_id or "", r.record_type, r.refers_to) for r in warc.read_archives(spark, f"{scratch}/w").collect()))
    assert got == [("", "revisit", "1"), ("1", "response", None), ("1", "response", None), ("2", "response", None)]
    warc.write_archives(pages.limit(0), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0


def test_whole_records_do_not_wait_for_others(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "a"), (2, "u", "b" * 100_000)], "page_id long, url string, html string").coalesce(1)
    warc.write_archives(pages, f"{scratch}/w")
    first = next(f for f in os.listdir(f"{scratch}/w") if f.endswith(".gz"))
    os.mkdir(f"{scratch}/twice")
    for name in ("a.gz", "b.gz"):
        shutil.copy(f"{scratch}/w/{first}", f"{scratch}/twice/{name}")
    got = [(r.page_id, r.complete, bytes(r.payload or b"")) for r in warc.read_archives(spark, f"{scratch}/twice").collect() if r.page_id == "1"]
    assert got == [("1", True, b"a")] * 2
