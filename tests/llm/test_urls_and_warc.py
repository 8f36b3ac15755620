"""URL verdicts against a plain rule search, and archives read back in ranges of any size."""

import gzip
import hashlib
import random
import re
from collections import Counter
from itertools import chain, combinations

import pytest
from pyspark.sql import functions as F

from tidepool.llm.urls import judge_urls
from tidepool.llm.warc import archive_pages, read_archives, write_archives

PAGES = "page_id long, url string, html string, host string, payload string"


def pages(spark, rows):
    return spark.createDataFrame([(*r, "clash", "clash") for r in rows], PAGES)


# Made-up addresses; blog hosts under .net and German pages are what the rules block.
URLS = [f"https://{a}.example.{tld}/{lang}/{k}" for k, (a, tld, lang) in enumerate(
    [(a, tld, lang) for a in ("m", "blog", "shop") for tld in ("com", "net", "org") for lang in ("en", "de", "fr")] * 6)]
ODD_URLS = [None, "", "no scheme/en/", "HTTP://A.NET/x", "http://xnet/", "http://net", "x://EXAMPLE.com/de/?q#f",
            "http://example.com/de", "a://b://c.org/fr/", "http://user@Ü.org:80/fr/1", "http://net/\n/en"]


def plain(url):
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    cut = min([rest.index(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    fitting = [r for r in rules if ("." + host).endswith("." + r.split("/")[0])
               and path.startswith(r[r.index("/"):])]
    rule = max(fitting, key=len, default=None)
    return host, path, rule, rules.get(rule)


@pytest.mark.parametrize("urls", [URLS + ODD_URLS * 2, ODD_URLS[:3], []], ids=["many", "unlisted", "none"])
def test_verdicts_follow_the_longest_rule(spark, urls):
    got = judge_urls(pages(spark, [(k, u, "") for k, u in enumerate(urls)])).collect()
    assert sorted(r.page_id for r in got) == list(range(len(urls)))
    for r in got:
        host, path, rule, verdict = plain(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if rule else r.verdict in ("allow", "block")
        assert all(token in host + "/" + path for token in r.together or [])


def test_mined_rules_reach_hosts_that_no_rule_names(spark):
    urls = URLS + ["https://new.example.org/de/9", "https://new.example.com/fr/9"]
    got = {r.page_id: r for r in judge_urls(pages(spark, [(k, u, "") for k, u in enumerate(urls)])).collect()}
    assert got[len(URLS)].verdict == "block" and "de" in got[len(URLS)].together
    assert all(r.confidence >= 0.9 for r in got.values() if r.together)


def mined_plainly(urls, min_support=0.002, min_confidence=0.9):
    """The verdict of every undecided URL by all combinations of its tokens."""
    def tokens(host, path):
        return frozenset(t for t in re.split(r"[\W_]+", f"{host}/{path}") if re.search(r"[^\W\d_]", t))

    parts = [plain(url) for url in urls]
    examples = {(tokens(host, path), verdict) for host, path, rule, verdict in parts if rule}
    found = {}
    for k, (host, path, rule, _) in enumerate(parts):
        if not rule:
            best, own = (0, 0, "allow"), sorted(tokens(host, path))
            for chosen in chain.from_iterable(combinations(own, n) for n in range(1, len(own) + 1)):
                verdicts = Counter(v for t, v in examples if t >= set(chosen))
                for verdict, n in verdicts.items():
                    if n >= max(3, min_support * len(examples)) and n >= min_confidence * verdicts.total():
                        best = max(best, (n / verdicts.total(), n, verdict))
            found[k] = best[2]
    return found


@pytest.mark.parametrize("seed", range(3))
def test_mined_verdicts_equal_a_search_of_all_combinations(spark, seed):
    draw = random.Random(seed)
    urls = [f"http://{draw.choice(['a', 'b', 'c', 'a.b'])}.{draw.choice(['net', 'org', 'example.com', 'example.net', 'info'])}/"
            f"{draw.choice(['en', 'de', 'fr'])}/{'-'.join(draw.sample(['x', 'y', 'z', 'twin-one', 'w'], 2))}/{k}" for k in range(300)]
    got = {r.page_id: r.verdict for r in judge_urls(pages(spark, [(k, u, "") for k, u in enumerate(urls)])).where(
        "rule IS NULL").collect()}
    assert got == mined_plainly(urls) and set(got.values()) == {"allow", "block"}


def test_long_and_repeated_urls_do_not_hold_up_mining(spark):
    words = "-".join(f"w{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(40))
    urls = URLS + [f"http://long.net/{words}"] + [f"http://often.org/fr/{words}/{k}" for k in range(30)] + [
        f"http://each.net/{words}/{'abcdefgh'[k]}x" for k in range(8)]
    assert len(judge_urls(pages(spark, [(k, u, "") for k, u in enumerate(urls)])).collect()) == len(urls)


def test_many_tasks_read_the_ranges(spark, tmp_path):
    listed = write_archives(pages(spark, ROWS).repartition(3), str(tmp_path / "warc"))
    size = sum(r.size for r in listed.collect())
    ranges = read_archives(listed, size // 90).select(F.spark_partition_id().alias("task"), "path").rdd
    assert ranges.getNumPartitions() >= 60


BODY = "<p>made-up page about wörds</p>" * 8
ROWS = [(k, f"http://h/{k}", BODY + str(k % 7)) for k in range(60)] + [
    (100, None, None), (101, "http://h/a b\r\nX: y", ""), (102, "u", "short"), (103, "u", "short"),
    (104, "u", "x" * 99), (105, "u", "x" * 99), (106, "u", "y" * 100), (107, "u", "y" * 100),
    (108, "u", "\x1f\x08 \r\n\r\n WARC/1.1" * 20), (109, "ü", "ß" * 700_000)]


@pytest.mark.parametrize("split_bytes", [50, 1000, 1 << 26])
def test_archives_give_every_page_back(spark, split_bytes):
    got = archive_pages(pages(spark, ROWS).repartition(3), split_bytes).collect()
    assert Counter(r.page_id for r in got) == Counter(r[0] for r in ROWS)
    html = {k: (h or "").encode() for k, _, h in ROWS}
    for r in got:
        payload = html[r.page_id]
        first = min(k for k, h in html.items() if h == payload)
        revisit = len(payload) >= 100 and first != r.page_id
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", first) if revisit else ("response", None))


def test_no_pages(spark):
    assert archive_pages(pages(spark, [])).collect() == []


def test_reader_takes_archives_with_stored_members_and_damage(spark, tmp_path):
    # Stored (uncompressed) members that contain the bytes beginning a member, and broken bytes between.
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
    bodies = [b"\x1f\x8b\x08 no member " * k for k in range(40)]
    members = [gzip.compress(record % (len(b), b), compresslevel=0) for b in bodies]
    data = b"".join(members[:20]) + members[3][:40] + b"\x1f\x8b\x08junk" + b"".join(members[20:])
    (tmp_path / "a.warc.gz").write_bytes(data)
    listed = spark.createDataFrame([(str(tmp_path / "a.warc.gz"), len(data))], "path string, size long")
    for split_bytes in (64, 999, 1 << 20):
        got = read_archives(listed, split_bytes).orderBy("position").collect()
        assert [bytes(r.payload) for r in got] == bodies


def test_archives_are_plain_gzip(spark, tmp_path):
    listed = write_archives(pages(spark, ROWS[:5]).coalesce(1), str(tmp_path / "warc")).collect()
    text = gzip.open(listed[0].path).read()
    assert text.count(b"WARC/1.1\r\n") == 5
