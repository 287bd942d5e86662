import re

from docforge.llm import url_filter

CASES = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "no scheme/casino": ("", "", None, "block"),
    "https://A.Example.ORG/es/1?q#f": ("a.example.org", "/es/1", "example.org/es/", "block"),
    "https://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
    "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "https://casino.org/x": ("casino.org", "/x", "org/", "allow"),
    "https://casino.org": ("casino.org", "", None, "block"),
    "http://x.com/fr/casino": ("x.com", "/fr/casino", "com/fr/", "allow"),
    "http://x.net/occasionally?spammer": ("x.net", "/occasionally", None, "allow"),
    "http://cheap-pills.net/": ("cheap-pills.net", "/", None, "block"),
    "http://cheap-cheap.net/": ("cheap-cheap.net", "/", None, "allow"),
    "http://é.net?a://b/c": ("é.net", "", None, "allow"),
    "http://x.net/" + "a/" * 50_000: ("x.net", "/" + "a/" * 50_000, None, "allow"),
}


def test_rules_and_terms_on_odd_urls(spark):
    rows = [(i, u, "old", 7) for i, u in enumerate(CASES)] * 2
    pages = spark.createDataFrame(rows, "page_id bigint, url string, verdict string, soft int")
    found = url_filter.judge_urls(pages).collect()
    assert len(found) == len(rows) and all(r.soft == 7 and (r.host, r.path, r.rule, r.verdict) == CASES[r.url] for r in found)
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_terms_match_a_plain_search():
    terms, vocabulary = url_filter.compile_terms(url_filter.VOCABULARY), url_filter.VOCABULARY
    for url in ("http://free.bets.net", "http://sexy.win/adult", "http://tracks.net/free", "http://win4free.net", "http://xxx", "http://a.spam2"):
        words = set(re.findall(r"[^\W\d_]+", url.lower()))
        expected = bool(words & set(vocabulary.strict)) or len(words & set(vocabulary.soft)) >= vocabulary.soft_limit
        assert url_filter.unwanted(url, terms, vocabulary.soft_limit) == expected, url


def test_advice_pages_stay_and_unwanted_sites_go():
    terms, limit = url_filter.compile_terms(url_filter.VOCABULARY), url_filter.VOCABULARY.soft_limit
    for path in ("security/phishing-awareness", "adult-education", "how-to-stop-spam", "free-download", "history-of-paris", "credit-unions"):
        assert not url_filter.unwanted(f"http://x.net/{path}", terms, limit), path
    for host in ("porno-gratis.net", "apuestas-bonus.net", "nackt-kostenlos.net", "adult-dating.net", "cheap-pillen.net"):
        assert url_filter.unwanted(f"http://{host}/", terms, limit), host
