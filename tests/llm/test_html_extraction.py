import math
import random
from itertools import compress, product

import numpy as np
import pytest

from tests.llm import samples
from tests.support import assert_same_rows, collect_rows
from tripcast.llm import jobs
from tripcast.llm.chain_crf import Chain, ChainCrf, NegativeLogLikelihood
from tripcast.llm.html_blocks import parse_page
from tripcast.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    extract_page_text,
)
from tripcast.llm.html_features import extract_page_features
from tripcast.sources.tables import create_local_table

LABELLED_PAGE_SCHEMA = "html string, main_text string"
CHAINS = [
    Chain([["a"], ["a", "b"], [], ["c"]], [0, 1, 0, 1]),
    Chain([], []),
    Chain([["b"]], [0]),
    Chain([["c"], ["b"]], [1, 1]),
]
LABELS = [[True, True, False, True], [], [False], [False, True]]


def made_up_page(seed):
    """Generate a synthetic (html, main_text) pair using semantic tags or divs with CSS classes."""
    rng = random.Random(seed)
    indices = range(2 + seed % 6)
    title, *paragraphs = [
        samples.generate_text(rng.randint(1, 40), (seed, n)) for n in indices
    ]
    body = f"<h1>{title}</h1>" + "".join(f"<p>{text}" for text in paragraphs)
    sections = [("nav", "<a href=/>home</a>"), ("article", body)]
    sections += [
        (tag, f"<p>{samples.generate_text(30, (seed, tag))}</p>")
        for tag in ("aside", "footer")
    ]
    template = "<{0}>{1}</{0}>" if seed % 2 else "<div class='{0}'>{1}</div>"
    elements = [template.format(*section) for section in sections]
    elements.append(
        f"<div id=comments><p>{samples.generate_text(90, (seed, 'said'))}</div>"
    )
    rng.shuffle(elements)
    return f"<title>{title}</title>{''.join(elements)}", "\n".join([title, *paragraphs])


@pytest.fixture(scope="module")
def model(spark):
    rows = [*map(made_up_page, range(60)), (None, "x"), ("<p>x", None), ("", "")]
    return fit_extractor(
        create_local_table(spark, rows, LABELLED_PAGE_SCHEMA), max_pages=50
    )


def score(model, chain, labels):
    emission_score = sum(
        model.weights[f] for item in compress(chain.features, labels) for f in item
    )
    transitions = zip(chain.edges[1:], labels, labels[1:])
    return emission_score + sum(
        model.transitions[edge][prev][curr] for edge, prev, curr in transitions
    )


@pytest.mark.parametrize("seed", range(10))
def test_likelihood_gradient_and_viterbi_match_brute_force(seed):
    nll = NegativeLogLikelihood(CHAINS, LABELS, edge_kinds=2)
    params = np.random.default_rng(seed).normal(size=3 + 8)
    weights, transitions = nll.split(params)
    crf = ChainCrf(dict(zip(nll.names, weights.tolist())), transitions.tolist())
    expected = 0.0
    for chain, labels in zip(CHAINS, LABELS):
        scores = {
            path: score(crf, chain, path)
            for path in product([False, True], repeat=len(labels))
        }
        assert tuple(crf.decode(chain)) == max(scores, key=scores.get)
        expected += (
            math.log(sum(map(math.exp, scores.values()))) - scores[tuple(labels)]
        )
    loss, gradient = nll.loss_and_gradient(params)
    perturbed_losses = [
        nll.loss_and_gradient(params + step)[0] for step in 1e-6 * np.eye(len(params))
    ]
    assert loss == pytest.approx(expected)
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-6, abs=1e-4
    )


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p> a &amp;\n <b>b</b>c&#33;<p>&lt;d&gt;", ["a & bc!", "<d>"]),
        ("<title>t</title><script>'</p>'</script><style>p{}</style><!-- c -->a", ["a"]),
        ("<div>a<p><b>b<br><p>c</b> d</p>e</div>f", ["a", "b", "c d", "e", "f"]),
        ("a<br>b<br> <br>c<hr>d", ["a b", "c", "d"]),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f",
            [*"abcdef"],
        ),
        ("<p>a<span hidden>x</span><svg><text>x</text></svg>b</i></div>c", ["abc"]),
        ("<p style='display: none'>x<p>a<![if x]>b<![nonsense]>", ["ab"]),
    ],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


@pytest.mark.parametrize(
    "html, part",
    [
        ("<div id=usercomments>x</div>", "comments"),
        ("<div class=adbox>x</div>", "advert"),
        ("<div class=sidebar>x</div>", "sidebar"),
        ("<div class='address download'>x</div>", "none"),
        ("<div aria-label=Advertisement>x</div>", "advert"),
        (
            "<article><p>a<section><h2>Comments (3)</h2><p>x</section></article>",
            "comments",
        ),
        ("<article><p>a<h2>Comments</h2><p>x</article>", "content"),
        (
            "<article><section><h2>Comments in Python</h2><p>x</section></article>",
            "content",
        ),
        ("<title>Comments</title><article><h1>Comments</h1><p>x</article>", "content"),
    ],
)
def test_classifies_sections_by_attributes_and_headings(html, part):
    assert f"nearest={part}" in extract_page_features(parse_page(html)).features[-1]


def test_individually_wrapped_paragraphs_are_siblings():
    page = parse_page(
        "<div><div><p>a</div><div><div><p>b</div></div><ul><li>c</ul></div>"
    )
    assert extract_page_features(page).edges == [0, 0, 0]


def test_held_out_pages_are_extracted_exactly(model):
    for html, expected in map(made_up_page, range(100, 160)):
        assert extract_page_text(html, model) == expected


def test_handles_edge_case_pages(spark, model):
    lines = [samples.generate_text(12, i) for i in range(5000)]
    long_html = "<article>" + "".join(f"<p>{line}" for line in lines)
    nested_html = "<div>" * 5000 + made_up_page(1)[0]
    rows = [
        (None, ""),
        ("", ""),
        ("", ""),
        ("<p></p", ""),
        (long_html, "\n".join(lines)),
    ]
    rows.append((nested_html, made_up_page(1)[1]))
    pages_df = samples.with_conflicting_columns(
        create_local_table(spark, rows, "html string, text string")
    )
    input_df = pages_df.withColumn("text", pages_df.html)
    assert_same_rows(
        collect_rows(extract_main_text(input_df, model)), collect_rows(pages_df)
    )


def test_extracts_no_text_without_labelled_pages(spark):
    pages_df = create_local_table(
        spark, [(None, None, "<p>a")], "page_id long, url string, html string"
    )
    empty_train_df = create_local_table(spark, [], LABELLED_PAGE_SCHEMA)
    assert collect_rows(jobs.learn_and_extract(pages_df, empty_train_df)) == [
        (None, None, "", 0)
    ]
    assert jobs.learn_and_extract(pages_df.limit(0), empty_train_df).isEmpty()
