import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import sorted_tuples, with_conflicting_columns
from thermcast.llm.html_text import extract_text, render

CASES = {
    "<h1>A</h1><p>b  <b>c</b>d\n e<p>f<br>g<br><br>h": "A\n\nb cd e\n\nf\ng\n\nh",
    "<div>a<div>b</div></div><div>c</div><span>d</span> e": "a\nb\nc\nd e",
    "<p><b>a<br><p>b</p>c</p>d": "a\n\nb\n\nc\n\nd",
    "<b>a<p>b</b>c</p>": "a\n\nbc",
    '<script>var t="</p>";</script><style>p{}</style><!-- <p>x -->&copy; &lt;a&gt;&#33;': "© <a>!",
    "<p hidden>x<p>a<i style='color:red; DISPLAY: none'>y</i><template><p>z</template>": "a",
    "<div style='visibility:hidden'>x<b style='visibility:visible'>a</b>y</div>": "a",
    "<dialog>x</dialog><dialog open>a</dialog><svg><text>y</text></svg><svg/>b": "a\nb",
    "<span style='display:block'>a</span><div style='display:inline'>b</div>c": "a\nbc",
    "<pre>\n  a  b\n\n c</pre>d": "  a  b\n\n c\n\nd",
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e<li value=1>f</ol><li>g</ul>": (
        "* a\n* b\n  9. c\n     d\n  10. e\n  1. f\n* g"
    ),
    "<dl><dt>a<dd>b<dt>c</dl><blockquote>d<p>e</blockquote>": "a\n  b\nc\n\n  d\n\n  e",
    "<table><caption>T<tr><th>name<th>n<tr><td>漢<td>1<br>2<tr><td>longer<td>3</table>": (
        "T\nname    n\n漢      1\n        2\nlonger  3"
    ),
    "<table><td rowspan=2>a<td>b<td>c<tr><td colspan=2>wide one<td>d</table>": (
        "a  b  c\n   wide one  d"
    ),
    "<table>stray<tr><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table></table>": (
        "stray\na  b   c\n   dd  e"
    ),
    "a < b <td>c": "a < b c",
    "<script src=https://cdn.example/>var unseen=1</script>a<svg><style/></svg>b": "ab",
    "<details>x<summary>a</summary><p>y<summary>z</summary></details><details open>b": "a\nb",
    "<body hidden><p>x": "",
    "<html style='visibility:hidden'><body>x<p style='visibility:visible'>a": "a",
    "<p>a<ul><li><li><ul><li><p>b<br><br></ul><li><p>c<p>d</ul>e": "a\n\n* * b\n* c\n\n  d\n\ne",
}
TAGS = (
    "p div b a ul ol li table tr td th tbody caption pre h1 h2 dl dd dt br select option col"
).split()


@pytest.mark.parametrize("html", CASES)
def test_layout(html):
    assert render(html)[1] == CASES[html]


@given(
    st.lists(
        st.sampled_from(
            [f"<{end}{tag}>" for tag in TAGS for end in ("", "/")] + ["{}"] * 20
        )
    )
)
@settings(max_examples=500, deadline=None)
def test_tag_soup_never_drops_or_duplicates_text(fragments):
    words = [f"[{n}]" for n in range(fragments.count("{}"))]
    assert sorted(
        re.findall(r"\[\d+]", render("".join(fragments).format(*words))[1])
    ) == sorted(words)


@given(
    st.lists(
        st.sampled_from([*"<>/!-[]&#;?=\"' ax1", "CDATA", "title", "script", "svg"])
    )
)
@settings(max_examples=500, deadline=None)
def test_malformed_markup_never_raises(fragments):
    render("".join(fragments))


@pytest.mark.parametrize("opening", ["<div>", "<b>", "<ul><li>", "<table><tr><td>"])
def test_deeply_nested_pages_preserve_all_text(opening):
    assert render(f"{opening}x" * 3000)[1].count("x") == 3000


def test_deeply_nested_table_preserves_layout():
    assert (
        render("<font>" * 50_000 + "<table><td>a<td>b<tr><td>cc<td>d")[1]
        == "a   b\ncc  d"
    )


def test_wraps_wide_cells_and_respects_large_colspan():
    lines = render(f"<table><td>{'x' * 130}<td>a<tr><td>y<td>b")[1].splitlines()
    assert lines == [f"{'x' * 120}  a", "x" * 10, f"{'y':122}b"]
    first_line, second_line = render(
        f"<table>{'<td>x' * 100}<td>a<tr><td colspan=100>y<td>b"
    )[1].splitlines()
    assert first_line.index("a") == second_line.index("b") == 300


def test_columns_wrap_beyond_max_line_width():
    text = render(f"<table>{'<td>x' * 5_000}<td>{'y<br>' * 5_000}")[1]
    assert (
        text.count("x") == text.count("y") == 5_000
        and max(map(len, text.split("\n"))) <= 2_000
    )


@given(
    st.lists(st.lists(st.text("abc", min_size=1), min_size=3, max_size=3), min_size=1)
)
@settings(deadline=None)
def test_table_columns_are_padded_to_longest_cell(grid):
    widths = [max(map(len, column)) for column in zip(*grid)]
    expected = ["  ".join(map(str.ljust, row, widths)).rstrip() for row in grid]
    rows_html = "".join(f"<tr><td>{'<td>'.join(row)}" for row in grid)
    assert render(f"<table>{rows_html}")[1].splitlines() == expected


def test_oversized_numeric_reference_becomes_replacement_character():
    assert render(f"a&#{'9' * 5000};b")[1] == "a\ufffdb"


def test_extract_text_adds_title_and_text_columns(spark):
    html = "<html><head><title> A &amp;\nB </title></head><body>c</body></html>"
    rows = [(1, html), (1, html), (None, None), (2, ""), (3, "<p>word " * 30_000)]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string")
    )

    result_df = extract_text(pages.withColumn("text", pages.key)).select(
        "page_id", "title", "text"
    )

    long_text = "\n\n".join(["word"] * 30_000)
    expected = [
        *[(1, "A & B", "c")] * 2,
        (None, None, ""),
        (2, None, ""),
        (3, None, long_text),
    ]
    assert sorted_tuples(result_df.collect()) == sorted_tuples(expected)
