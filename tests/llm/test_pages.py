"""Tests for HTML text extraction and URL filtering. All pages and URLs are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import create_documents_df, generate_text
from tests.support import create_df, collect_sorted_rows
from wellqueue.llm.html_extraction import (
    cluster_threshold,
    extract_main_text,
    main_text,
)
from wellqueue.llm.queries import URL_RULES
from wellqueue.llm.url_filter import (
    MarkovModel,
    apply_rules,
    filter_urls,
    fit_url_model,
    score_urls,
    extract_url_ngrams,
)

FIRST, SECOND, THIRD = (generate_text(n_words, n_words) for n_words in (60, 90, 40))
BODY = (
    f"<h1>The title</h1>\n<p>{FIRST}</p><h2 id=related-work><a href=#related-work>Next</a></h2>"
    "<p>Fish &amp;\n <b>ch</b>ips &#233; <a href=x>link</a> on<br>and on"
    f"<p>{SECOND}<ul><li>one<li>two</ul><script>write('<p>no</p>')</script><p>{THIRD}</p><p>End.</p>"
)
BLOCKS = [
    "The title",
    FIRST,
    "Next",
    "Fish & chips é link on and on",
    SECOND,
    "one",
    "two",
    THIRD,
    "End.",
]
ARTICLE = "\n\n".join(BLOCKS)
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{number}">Section {number}</a></li>' for number in range(8)
    )
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><div><span>user{seed}</span></div><p>{generate_text(30, seed)}</p></div>"
    for seed in range(9)
)
AUTHOR_LINK_COMMENTS_HTML = "".join(
    f"<div><div><a href=/u>user</a> today</div><p>{generate_text(90, seed)}</p></div>"
    for seed in range(12)
)
DATED_COMMENTS_HTML = "".join(
    f"<li class='row r{seed}'><p>{generate_text(40, seed)}</p><time>Monday</time></li>"
    for seed in range(3)
)
MARKUP = (
    "<p> </p> <div> </div> <div/> <li> <ul> <td> <tr> <h1> </h2> <article> </article> <nav> </nav> <main> <a\thref> "
    "<br> <br/> <![ ]> <!-- --> <script> </script> & &#x110000; &#xD800; < word longer\ttext"
).split(" ")

LAYOUTS = {
    "semantic tags": (
        f"<head><title>Site</title><style>p {{}}</style></head><header><h1>Site</h1></header><nav>{LINKS}</nav><main>"
        f"<article class=comments-open>{BODY}{LINKS}<footer>Filed</footer></article><section>{COMMENTS_HTML}</section></main>"
        f"<aside><p>{generate_text(70, 1)}</p></aside><form><p>{generate_text(30, 2)}</p><button>Go</button></form><footer>©</footer>"
    ),
    "named boxes": (
        f'<div id="cookieNotice"><p>{generate_text(50, 3)}</p></div><div class="wrap has-sidebar"><div class="post">{BODY}'
        f'<div class="ad">{generate_text(20, 4)}</div><p hidden>secret</p></div><div id="comments">{COMMENTS_HTML * 3}</div></div>'
    ),
    "no hints": (
        f"<div>{LINKS}</div><div><span>Sale</span> <b>now</b></div><div><div>{BODY}</div><div><h3>More</h3>{LINKS}"
        f"</div></div><div>{COMMENTS_HTML}</div><div>All rights reserved <a href=/>Home</a></div>"
    ),
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>Printed today</table>",
    "inside a form": f"<form><nav>{LINKS}</nav><div>{BODY}</div></form>",
    "bare and cut short": f"{BODY}<div class=",
    "bare with a last word": f"{LINKS}{BODY}<div>{generate_text(12, 5)}</div>",
    "outweighed by signed comments": f"{LINKS}<div>{BODY}</div><div class=below>{AUTHOR_LINK_COMMENTS_HTML}</div>",
    "dated comments within": f"<article>{BODY}<ol>{DATED_COMMENTS_HTML}</ol></article>",
    "comments under a heading": f"<div>{BODY}<h3>9 Comments</h3>{COMMENTS_HTML}</div>",
    "comments as articles": f"<article>{BODY}<article><p>{generate_text(50, 6)}</p></article></article>",
    "labelled boxes": f"<div>{BODY}<p itemprop=comment>{FIRST}<p aria-label=Advertisement>{SECOND}</div>",
    "named after its sidebar": f"<div class=sidebar-left><article>{BODY}</article></div><aside>{AUTHOR_LINK_COMMENTS_HTML}</aside>",
    "outweighed outside main": f"<div>{generate_text(2000, 7)}</div><main>{BODY}</main><div>{generate_text(20, 8)}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE


@pytest.mark.parametrize(
    "page",
    ["<form>{}<div>{}</div></form>", "<h1><a href=/>Site</a></h1>{}<div>{}</div>"],
)
def test_extracts_article_without_h1(page):
    assert main_text(page.format(LINKS, BODY.replace("h1>", "h2>"))) == ARTICLE


def test_keeps_main_content_that_resembles_comments():
    assert (
        main_text(f"<div>{BODY}<h2>Comments</h2><p>{FIRST}</div>")
        == f"{ARTICLE}\n\nComments\n\n{FIRST}"
    )
    assert all(
        generate_text(90, seed)
        in main_text(f"<h1>Forum</h1>{AUTHOR_LINK_COMMENTS_HTML}")
        for seed in range(12)
    )


def test_extracts_flat_page_content_by_tag_ratio():
    boilerplate = "".join(
        f"<div><span><i>Offer {number}</i></span></div>" for number in range(9)
    )
    assert main_text(
        f"{boilerplate}{LINKS}<div>{FIRST}</div><div>So.</div><div>{SECOND}</div>{LINKS}{boilerplate}"
    ) == (f"{FIRST}\n\nSo.\n\n{SECOND}")


def test_keeps_all_article_sections():
    sections = f"<section><p>{FIRST}<p>{SECOND}</section><section><h2>Last</h2><p>{THIRD}</section>"
    expected = "\n\n".join(["Title", FIRST, SECOND, "Last", THIRD])
    assert main_text(f"{LINKS}<div><h1>Title</h1>{sections}</div>") == expected


def test_threshold_is_half_the_upper_cluster_centroid():
    assert cluster_threshold(np.array([0.5, 1.0, 5.0, 6.0, 7.0])) == 3


@settings(max_examples=500)
@given(st.lists(st.sampled_from(MARKUP)))
def test_handles_malformed_html(fragments):
    text = main_text("".join(fragments))
    assert all(
        block == " ".join(block.split())
        for block in text.encode().decode().split("\n\n")
    )


def test_handles_edge_case_pages(spark):
    long_text = generate_text(100_000, 0)
    sources = [
        None,
        "",
        f"<nav>{LINKS}</nav>",
        "plain  words",
        "<div>" * 5000 + long_text,
        BODY,
        BODY,
        f"a &#{'9' * 5000};",
    ]
    pages = create_documents_df(spark, list(enumerate(sources))).selectExpr(
        "*", "text AS html"
    )
    texts = [
        text
        for _, text in collect_sorted_rows(extract_main_text(pages), "doc_id", "text")
    ]
    assert texts == ["", "", "", "plain words", long_text, ARTICLE, ARTICLE, "a �"]
    assert collect_sorted_rows(extract_main_text(pages.limit(0))) == []


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        None: ("", "", None),
        "": ("", "", None),
        "example.com/en/": ("", "", None),
        "http://a.com": ("a.com", "", None),
        "http://a.com:80/": ("a.com:80", "/", None),
        "http://telecom/": ("telecom", "/", None),
        "HTTP://É.Example.COM/en/X?u=http://b.net/#c": (
            "É.example.com",
            "/en/X",
            "example.com/en/",
        ),
        "http://m.www.example.com/en/#x": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "://net/fr/" + "x\n" * 50_000: ("net", "/fr/" + "x\n" * 50_000, "net/fr/"),
        "http://a.net?/es/": ("a.net", "", None),
    }
    pages = create_documents_df(spark, list(enumerate(cases)) * 2).withColumnRenamed(
        "text", "url"
    )
    actual = collect_sorted_rows(
        filter_urls(pages, URL_RULES), "doc_id", "host", "path", "rule", "verdict"
    )
    verdicts = {rule.host + rule.path: (rule.verdict,) for rule in URL_RULES}
    assert actual[::2] == actual[1::2]
    assert [row[1:4] for row in actual[::2]] == list(cases.values())
    assert all(
        verdict in verdicts.get(rule, ("allow", "block"))
        for *_, rule, verdict in actual
    )
    assert collect_sorted_rows(filter_urls(pages.limit(0), URL_RULES)) == []
    assert set(collect_sorted_rows(filter_urls(pages, ()), "verdict")) == {("allow",)}


def test_next_byte_probabilities_sum_to_one():
    ngrams, counts = np.unique(
        extract_url_ngrams(pa.array(["abcabd", "abcx", "abc"]))[0], return_counts=True
    )
    model = MarkovModel.of(ngrams, counts * (counts > 1))
    for prefix in ("abc", "zab", ""):
        contexts = [
            order_ngrams[-1] >> 8
            for order_ngrams in extract_url_ngrams(pa.array([prefix]))[0]
        ]
        assert model.probabilities(
            [context << 8 | np.arange(256) for context in contexts]
        ).sum() == pytest.approx(1)


@pytest.mark.parametrize("max_grams", [300, 100_000])
def test_classifies_unseen_urls_despite_class_imbalance(spark, max_grams):
    def create_examples_df(seeds):
        specs = [
            (seed, *(("block", "nl") if seed % 10 == 0 else ("allow", "de")))
            for seed in seeds
        ]
        rows = [
            (
                f"https://{generate_text(1, seed, lang)}.test/{generate_text(3, -seed, lang)}",
                verdict,
            )
            for seed, verdict, lang in specs
        ]
        return create_df(spark, "url string, verdict string", rows)

    model = fit_url_model(create_examples_df(range(1500)), max_grams)
    assert len(np.union1d(model.accepted.grams, model.rejected.grams)) <= max_grams
    scored = score_urls(create_examples_df(range(2000, 3000)), model).toPandas()
    block_rates = (scored.block_probability > 0.5).groupby(scored.verdict).mean()
    assert block_rates["block"] > 0.9
    assert block_rates["allow"] < 0.1


@pytest.mark.parametrize("head_grams", [0, 300, 1_000_000])
def test_scores_use_all_ngrams_regardless_of_broadcast_limit(spark, head_grams):
    rows = [
        (
            f"https://big.test/{generate_text(2, seed)}",
            "block" if seed % 7 == 0 else "allow",
        )
        for seed in range(1000)
    ]
    rows += [
        (f"https://{generate_text(1, seed, 'es')}.test/{seed}", "block")
        for seed in range(200)
    ]
    examples = create_df(spark, "url string, verdict string", rows)
    training_rows = collect_sorted_rows(
        examples.where("pmod(xxhash64(url), 5) != 0").distinct()
    )
    urls = [url for url, _ in rows] + ["ftp://unseen.example/É", "", None]
    ngrams, url_indices = extract_url_ngrams(pa.array(urls))

    def compute_log_likelihoods(verdict):
        training_ngrams = extract_url_ngrams(
            pa.array([url for url, label in training_rows if label == verdict])
        )[0]
        return np.bincount(
            url_indices,
            np.log(
                MarkovModel.of(
                    *np.unique(training_ngrams, return_counts=True)
                ).probabilities(ngrams)
            ),
        )

    expected = (
        compute_log_likelihoods("block") - compute_log_likelihoods("allow")
    ) / np.bincount(url_indices)
    pages = create_df(spark, "id long, link string", list(enumerate(urls)))
    scored = score_urls(pages, fit_url_model(examples, head_grams), "link")
    assert [
        score for _, score in collect_sorted_rows(scored, "id", "score")
    ] == pytest.approx(expected, abs=1e-9)


def test_joined_and_broadcast_ngrams_give_same_results_for_edge_case_urls(spark):
    urls = [f"http://h{i}.{'net/fr' if i % 3 else 'com/de'}/{i}" for i in range(60)]
    urls += [None, "", "http://É.org/\x00", "://net/fr/" + "x\n" * 50_000]
    pages = create_documents_df(spark, list(enumerate(urls)) * 2).withColumnRenamed(
        "text", "url"
    )
    join_model, broadcast_model = (
        fit_url_model(apply_rules(pages, URL_RULES), size) for size in (20, 1_000_000)
    )
    actual, expected = (
        filter_urls(pages, URL_RULES, model) for model in (join_model, broadcast_model)
    )
    assert actual.dtypes == expected.dtypes
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)
    assert collect_sorted_rows(filter_urls(pages.limit(0), URL_RULES, join_model)) == []
