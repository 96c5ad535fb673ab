"""Tests for HTML parsing, tree matching and wrapper induction. All pages, including malformed ones, are synthetic."""

import json
import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartmill.llm.corpus import read_corpus_table
from chartmill.llm.main_text import extract_main_text
from chartmill.llm.page_trees import parse_page
from chartmill.llm.queries import page_texts
from chartmill.llm.tree_matching import align
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.building import (
    collect_and_check_passthrough,
    generate_random_text,
    table,
    with_clashing_columns,
)

# Maps HTML to its expected main text when no wrapper is available.
SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "plain  text\n< 3": "plain text < 3",
    "<p>a <b>b</b>c&amp;d &lt;p&gt; &#233;&nbsp;e<br>f<p>g<ul><li>h<li>i</ul>j": "a bc&d <p> é e\nf\ng\nh\ni\nj",
    '<title>t</title><script>s="</p>"</script><STYLE>p{}</STYLE><!-- <p>c --><p title="a>b">kept<!-- open': "kept",
    """<header><h1>Site</h1></header><nav>n</nav><div class="cookie-notice">c</div><div class="has-sidebar"><article>
    <header><h1>Title</h1></header><p>One <span class="ad">buy <span>now</span> cheap</span>two</p><aside>s</aside>
    <form><p>f</form><p hidden>h<p><a href=x>three</a></article></div>
    <section id="comments"><article>reader</article></section><footer>f</footer>""": "Title\nOne two\nthree",
    "<div><a href=a>Home</a> | <a href=b>Us</a></div><div>Some <a href=c>linked</a> prose</div>": "Some linked prose",
    "<div>Hello</div><h1>Title</h1><main><p>The body of the page</main>": "Title\nThe body of the page",
    "<div>" * 5000 + "deep" + "</span>" * 5000: "deep",
    "<p>&#" + "9" * 5000 + ";": "�",
    "<p>long<h2>part</h2>" * 20_000: "\n".join(["long", "part"] * 20_000),
}

MARKUP_FRAGMENTS = "<p> </p> <li> <td> <tr> </ul> <a> </a> <div ='\" < > <!-- &# x <script> </ <svg>".split()

leaf_strategy = st.tuples(st.sampled_from("ab"))
tree_strategy = st.recursive(
    leaf_strategy,
    lambda trees: st.builds(
        lambda root, children: (*root, *children),
        leaf_strategy,
        st.lists(trees, max_size=5),
    ),
    max_leaves=14,
)


def brute_force_tree_matching(left: tuple, right: tuple) -> int:
    def match_forests(left_trees: tuple, right_trees: tuple) -> int:
        if not left_trees or not right_trees:
            return 0
        paired_score = brute_force_tree_matching(
            left_trees[0], right_trees[0]
        ) + match_forests(left_trees[1:], right_trees[1:])
        return max(
            paired_score,
            match_forests(left_trees[1:], right_trees),
            match_forests(left_trees, right_trees[1:]),
        )

    return 1 + match_forests(left[1:], right[1:]) if left[0] == right[0] else 0


def get_preorder_labels(tree: tuple) -> list[str]:
    return [
        tree[0],
        *(label for child in tree[1:] for label in get_preorder_labels(child)),
    ]


def create_pages_df(spark, rows):
    return table(spark, "url string, html string", rows)


@settings(deadline=None, database=None)
@given(tree_strategy, tree_strategy)
def test_alignment_is_maximum_matching_preserving_labels_and_order(left, right):
    pairs = [
        pair
        for pair in enumerate(align(json.dumps(left), json.dumps(right)))
        if pair[1] is not None
    ]
    assert len(pairs) == brute_force_tree_matching(left, right)
    assert all(
        get_preorder_labels(left)[left_index] == get_preorder_labels(right)[right_index]
        for left_index, right_index in pairs
    )
    assert [right_index for _, right_index in pairs] == sorted(
        {right_index for _, right_index in pairs}
    )


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_parses_arbitrary_markup(fragments):
    tree_json, blocks = parse_page("".join(fragments))
    assert all(
        block.text and block.node.slot < len(get_preorder_labels(json.loads(tree_json)))
        for block in blocks
    )


def test_falls_back_to_markup_heuristics_without_wrapper(spark):
    pages_df = with_clashing_columns(
        create_pages_df(spark, [(None, html) for html in [*SINGLE_PAGE_CASES, ""]]),
        "TEXT",
        "host",
    )
    expected = [
        (html, SINGLE_PAGE_CASES[html], len(SINGLE_PAGE_CASES[html]))
        for html in [*SINGLE_PAGE_CASES, ""]
    ]
    assert_same_rows(
        collect_and_check_passthrough(
            extract_main_text(pages_df), "html", "text", "n_chars"
        ),
        expected,
    )


def test_removes_constant_nodes_as_boilerplate_without_markup_hints(spark, either_size):
    def render_page(page_index: int, body: list[str]) -> str:
        optional_table = "<table><tr><td></table>" if page_index % 3 == 0 else ""
        paragraphs = "".join(f"<p>{line}" for line in body[1:])
        return f"{optional_table}<div>Welcome</div><div><h2>{body[0]}</h2>{paragraphs}<p>Tell a friend</div><div>Imprint</div>"

    bodies = [
        [
            generate_random_text((page_index, line_index), 12)
            for line_index in range(2 + page_index)
        ]
        for page_index in range(8)
    ]
    bodies[1].append("Imprint")
    story = [generate_random_text(("story", line_index), 12) for line_index in range(5)]
    cases = [
        *(
            (f"http://NEWS.test/{page_index}", render_page(page_index, body), body)
            for page_index, body in enumerate(bodies)
        ),
        (
            "http://alone.test/",
            render_page(1, bodies[0]),
            ["Welcome", *bodies[0], "Tell a friend", "Imprint"],
        ),
        *(
            (f"http://copies.test/{page_index}", "<p>Same<p>text", ["Same", "text"])
            for page_index in range(8)
        ),
        *(
            (
                f"http://drafts.test/{n}",
                f"<article><p>{'<p>'.join(story)}<p>{n}",
                [*story, str(n)],
            )
            for n in range(8)
        ),
    ]
    extracted_df = extract_main_text(
        create_pages_df(spark, [case[:2] for case in cases])
    )
    assert dict(collect_rows(extracted_df, "url", "text")) == {
        url: "\n".join(lines) for url, _, lines in cases
    }


def test_extracts_variable_slots_even_outside_article_and_main(spark):
    templates = {
        "teaser": "<main><h1>{0}</h1><p>{1}</p></main><section><article>{2}</article></section>",
        "lead": "<div>Welcome</div><main><p>{0}</main><div><p>{1}<p>{2}</div><aside>{0}</aside>",
        "plug": "<main><h1><a href=x>{0}</a></h1><p>{1}<p>{2}</main><article>Read our book</article>",
    }
    stories = [
        [generate_random_text((page_index, line_index), 12) for line_index in range(3)]
        for page_index in range(6)
    ]
    cases = [
        (f"http://{host}.test/{page_index}", template.format(*story), story)
        for host, template in templates.items()
        for page_index, story in enumerate(stories)
    ]
    shared_text = generate_random_text("same", 30)
    cases += [
        (
            f"http://same.test/{n}",
            f"<p>Hi<main>{shared_text}</main><div>{n}",
            [shared_text, str(n)],
        )
        for n in range(6)
    ]
    extracted_df = extract_main_text(
        create_pages_df(spark, [case[:2] for case in cases])
    )
    assert dict(collect_rows(extracted_df, "url", "text")) == {
        url: "\n".join(lines) for url, _, lines in cases
    }


def test_induces_one_wrapper_per_host_template(spark, either_size):
    english = "<div>Welcome</div><div><h2>{}</h2><p>{}</div><div>Imprint</div><p>Acme"
    german = (
        "<div>Willkommen</div><div><h2>{}</h2><p>{}</div><div>Impressum</div><p>Acme"
    )
    tabular = "<table><tr><th>From the archive<td><h3>{}</h3><p>{}</table>"
    cases = []
    for page_index in range(10):
        title = generate_random_text(("title", page_index), 3)
        story = generate_random_text(("story", page_index), 30)
        for host, template, lines in [
            ("languages", english if page_index < 6 else german, [title, story]),
            ("layouts", english if page_index < 6 else tabular, [title, story]),
            (
                "categories",
                english,
                ["Sports" if page_index < 6 else "Politics", story],
            ),
            (
                "reprints",
                english,
                [
                    title,
                    story if page_index < 6 else generate_random_text("reprint", 30),
                ],
            ),
            (
                "revisions",
                english,
                [
                    str(page_index),
                    "<p>".join(
                        generate_random_text((page_index < 6, line_index), 30)
                        for line_index in range(2)
                    ),
                ],
            ),
        ]:
            cases.append(
                (
                    f"http://{host}.test/{page_index}",
                    template.format(*lines),
                    "\n".join(lines).replace("<p>", "\n"),
                )
            )
    extracted_df = extract_main_text(
        create_pages_df(spark, [case[:2] for case in cases])
    )
    assert dict(collect_rows(extracted_df, "url", "text")) == {
        url: text for url, _, text in cases
    }


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_pages_df(spark, [])).count() == 0


@pytest.mark.parametrize("snapshot", ["sample", "large_sample"])
def test_extracts_article_text_from_every_sample_page(spark, request, snapshot):
    def extract_article_text(html: str) -> str:
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(unescape(fragment).split())
            for fragment in fragments
            if fragment.strip()
        )

    corpus_dir = request.getfixturevalue(snapshot)
    pages = collect_rows(
        read_corpus_table(spark, corpus_dir, "pages"), "page_id", "html"
    )
    assert dict(collect_rows(page_texts(spark, corpus_dir), "page_id", "text")) == {
        page_id: extract_article_text(html) for page_id, html in pages
    }
