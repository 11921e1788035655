"""Layout of small made-up pages, and odd ones."""

import pytest
from pyspark.sql import functions as F

from bizreport.llm.page_text import page_text, with_page_text

PAGES = [
    ("<p>One<p>Two<br>lines", "One\n\nTwo\nlines"),
    ("a <b>b</b>\n c<div>d</div>e", "a b c\nd\ne"),
    ("<ul><li>a<li>b<ol><li>x<li>y</ol><li>c</ul>", "- a\n- b\n  1. x\n  2. y\n- c"),
    ("<table><tr><th>Name<th>No<tr><td>Ann<td>12<tr><td>Bo<br>Lee<td>3</table>", "Name  No\nAnn   12\nBo    3\nLee"),
    ("<table><tr><td>a<table><tr><td>b<td>c</table><td>d</table>", "a     d\n\nb  c"),
    ("<head><title>no</title><style>p{}</style></head><script>var a='<p>no'</script>yes<!-- no -->", "yes"),
    ("<html><head><title>no</title><meta charset=x><p>Text<p>more", "Text\n\nmore"),
    ("<head>\n<noscript><p>no</p></noscript><script>no</script>\nText <b>more</b>", "Text more"),
    ("<div hidden>no<p>no</div>a<span style='DISPLAY : none'>no</span>b<i style='visibility:hidden'>no</i>", "ab"),
    ("<pre>  a\n   b</pre>end", "  a\n   b\n\nend"),
    ("&copy; 5 &lt; 6 &amp;amp;", "© 5 < 6 &amp;"),
    ("<td>loose</td><tr><td>row</td></tr></p></div>end", "loose\nrow\nend"),
    ("<table><tr><th colspan=2>Name<th>No<tr><td>Ann<td>Lee<td>12</table>", "Name      No\nAnn  Lee  12"),
    ("<table><tr><td colspan=2>A long name<td>1<tr><td>a<td>b<td>2</table>", "A long name  1\na  b         2"),
    ("<table><tr><td rowspan=2>2025<td>Jan<td>1<tr><td>Feb<td>2<tr><td>2026<td>Mar<td>3</table>", "2025  Jan  1\n      Feb  2\n2026  Mar  3"),
    ("<table><tr><td rowspan=0 colspan=x>a<td>b<tr><td>c<tr><td>d</table>", "a  b\n   c\n   d"),
    (f"<table><tr><td>{'word ' * 20}<td>1<tr><td>b<td>2</table>", f"{'word ' * 11}word  1\n{'word ' * 7}word\nb{' ' * 60}2"),
    (f"<table><tr><td>a<td>{'word ' * 20}</table>", "a  " + "word " * 19 + "word"),
    ("<div style='visibility:hidden'>no<b style='visibility: visible'>yes</b>no</div>", "yes"),
    ("<ul><li style='visibility:hidden'>no<li>yes</ul><p style='backface-visibility:hidden'>yes", "- yes\n\nyes"),
    ("<details>no<summary>Title</summary>no<p>no</p><b>no</b><summary>no</summary></details>end", "Title\nend"),
    ("<details open><summary>Title</summary>yes</details>", "Title\nyes"),
    ("<ol start=9><li>a<li>b<li value=3>c<li>d</ol>", "9. a\n10. b\n3. c\n4. d"),
    ("", ""), ("< a > b <", "< a > b <"), ("x <p", "x <p"), (" \n ", ""),
]


@pytest.mark.parametrize("html, text", PAGES)
def test_layout(html, text):
    assert page_text(html) == text


def test_deep_and_long_pages():
    assert page_text("<div>" * 50_000 + "x") == "x"
    assert page_text("<p>ab</p>" * 20_000).count("ab") == 20_000


def test_pages_table(spark):
    rows = [(i, html) for i, (html, _) in enumerate(PAGES)] + [(99, None), (99, None)]
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumn("text", F.lit("clashing name"))
    want = [(i, text) for i, (_, text) in enumerate(PAGES)] + [(99, ""), (99, "")]
    assert sorted((r.page_id, r.text) for r in with_page_text(pages).collect()) == sorted(want)
    assert with_page_text(pages.limit(0)).count() == 0
