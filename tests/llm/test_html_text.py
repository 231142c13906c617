"""Visible text of small pages written for the tests."""

from __future__ import annotations

import pytest

from giftgrid.llm.html_text import extract_text, html_to_text


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("", ""),
        ("a < b &amp; c &lt;d>", "a < b & c <d>"),
        ("<p>One<p>Two <b>bold</b>, end", "One\n\nTwo bold, end"),
        ("<div>a</div><div>b<br>c</div>", "a\nb\nc"),
        ("<title>T</title><style>p{}</style><script>var t='</p>';</script><p>Seen", "Seen"),
        ("x<span hidden>no</span><i style='display: none'>no</i><!-- no -->y", "xy"),
        ("<ul><li>a<li>b<ul><li>c</ul></ul>after", "  - a\n  - b\n    - c\nafter"),
        ("<ol><li>a</li><li>b</li></ol>", "  1. a\n  2. b"),
        ("<table><tr><th>Name<th>N<tr><td>Bo<td>10<tr><td>Alexis<td>7</table>", "Name    N\nBo      10\nAlexis  7"),
        ("<table><tr><td>a<table><tr><td>in</table><td>b</table>z", "a   b\nin\n\nz"),
        ("<table><tbody><td>a<td>b<tr><td>c</table>", "a  b\nc"),
        ("<table><td>a<td>b</table>", "a  b"),
        ("<table><tbody>stray<form><tr><td>a<td>b</tr></form><tr><td>c</tbody></table>z", "stray\na  b\nc\n\nz"),
        ("<table><tr><form><td>a<td>b</form></table>", "a  b"),
        ("<table><tr><template><td>no</template><td>a</table>", "a"),
        ("<p title='A hidden gem' class=\"nav hidden md:flex\" data-x='display:none'>seen", "seen"),
        ("a<b HIDDEN=''>no</b><b style=\"color:red;DISPLAY:none\">no</b><input hidden/>b", "ab"),
        ("<img title='x alt=no' alt='A &amp; B'>", "A & B"),
        ("<pre>a\n  b</pre>", "a\n  b"),
        ("<p>a  \n b</p> <p> c </p>", "a b\n\nc"),
        ("<img alt='A cat'> sat", "A cat sat"),
        ("<p title='a>b'>ok", "ok"),
        ("<script>never closed <p>x", ""),
        ("<p title=it's>Hello</p><a title='it's'>you</a> 'there'", "Hello\n\nyou 'there'"),
        ("<a href = \"x>y\" b='>'>z", "z"),
        ("<table><tr><th colspan=2>Both<th>Last<tr><td>a<td>b<td>c</table>", "Both  Last\na  b  c"),
        ("<table><tr><th colspan=2>Long heading<th>N<tr><td>a<td>b<td>c</table>", "Long heading  N\na  b          c"),
        ("<table><tr><td rowspan=2>x<td>1<tr><td>2<tr><td>y<td colspan=junk>3</table>", "x  1\n   2\ny  3"),
        ("<table><tr><td colspan=99999>wide<td>z</table>", "wide  z"),
        ("<head><meta charset=x><body>text", "text"),
    ],
)
def test_layout(page, text):
    assert html_to_text(page) == text


def test_any_depth_and_length():
    assert html_to_text("<div>" * 50_000 + "deep") == "deep"
    assert len(html_to_text("<p>word</p>" * 50_000).split()) == 50_000
    assert html_to_text("<table><tr><td>" * 3000 + "deep") == "deep"


def test_table_of_pages(spark):
    rows = [(1, "<p>a", "u"), (2, None, None), (2, None, None)]
    df = spark.createDataFrame(rows, "page_id long, html string, text string")
    assert sorted((r.page_id, r.text) for r in extract_text(df).collect()) == [(1, "a"), (2, ""), (2, "")]
    assert extract_text(df.limit(0)).count() == 0
