"""Span expansion and text rules of the page decoder (pure Python, no Spark)."""

import pytest

from ledgermatch.sources import pagedecode as PD


def cell(spec):
    """'A(r2,c2)' -> <td rowspan=2 colspan=2>A</td>; '_' is an empty cell."""
    text, attrs = spec, ""
    if "(" in spec:
        text, args = spec[:-1].split("(")
        for a in args.split(","):
            attrs += f' {"rowspan" if a[0] == "r" else "colspan"}="{a[1:]}"'
    return f"<td{attrs}>{'' if text == '_' else text}</td>"


def table(spec):
    rows = [r.split() for r in spec.split("/")]
    return "<table>" + "".join("<tr>" + "".join(cell(c) for c in r) + "</tr>" for r in rows) + "</table>"


def grid_of(html):
    return PD.expand_grid(PD.parse(html).find("table"))


def expect(spec):
    return [["" if c == "_" else c for c in r.split()] for r in spec.split("/")]


@pytest.mark.parametrize("given,expected", [
    ("A(r2) b c / d e", "A b c / A d e"),
    ("x y z / A(c2) b", "x y z / A A b"),
    ("x y z / A(r2,c2) b / c", "x y z / A A b / A A c"),
    ("x y z / a", "x y z / a _ _"),
    ("a b C(r2) / d", "a b C / d _ C"),
    ("H(c2) z / a", "H H z / a _"),
    ("a(c2) Z(r2) / b(c2) / c(c2) d", "a a Z / b b / c c Z d"),
    ("a B(r2) c / D(c2) e / f g h", "a B c / D D e / f B g h"),
    ("a(c0) b", "b _"),
    ("a(r0) b / c", "a b / c _"),
])
def test_span_cases(given, expected):
    assert grid_of(table(given)) == expect(expected)


def test_nested_table_adds_cells_and_rows():
    html = "<table><tr><td>a<table><tr><td>x</td></tr></table></td><td>b</td></tr></table>"
    assert grid_of(html) == [["ax", "x", "b"], ["x", "", ""]]


@pytest.mark.parametrize("span", ['colspan="x"', 'colspan=""', 'rowspan="1.5"', "colspan"])
def test_bad_span_is_an_error(span):
    html = f'<div class="innerCell"><h3>T</h3><table><tr><td {span}>a</td></tr></table></div>'
    assert PD.decode_page(html)[0] == "bad_span"


def test_wide_colspan_and_untitled_sections():
    wide = '<div class="innerCell"><h3>T</h3><table><tr><td colspan="5000">a</td></tr></table></div>'
    assert PD.decode_page(wide)[0] == "span_too_wide"
    untitled = '<div class="innerCell"><table><tr><td colspan="x">a</td></tr></table></div>'
    assert PD.decode_page(untitled)[0] is None
    later = '<div class="innerCell"><h3>T</h3><table><tr><td>a</td></tr></table><table><tr><td colspan="x">b</td></tr></table></div>'
    assert PD.decode_page(later)[0] is None


@pytest.mark.parametrize("inner,text", [
    ("10.0.0.1<br>10.0.0.2", "10.0.0.110.0.0.2"),
    ("a <b>b</b><!-- c -->&nbsp;", "ab"),
    ("x < y", "x < y"),
    ("<script>var s = '<td>no</td>';</script>ok", "ok"),
    ("  padded　", "padded"),
])
def test_cell_text(inner, text):
    html = f"<table><tr><td>{inner}</td></tr></table>"
    assert grid_of(html) == [[text]]


def test_sections_titles_and_flags():
    html = (
        '<div class="wide innerCell"><h3> A </h3><table><tr><td>h</td></tr></table></div>'
        '<div class="innerCell"><h3>Notes</h3></div>'
        '<div class="innerCell"><h3>Empty</h3><table></table></div>'
        '<div class="innerCell"><table><tr><td>x</td></tr></table></div>'
        '<div class="innercell"><h3>lower</h3></div>'
        "<script>var t = '<div class=\"innerCell\"><h3>no</h3></div>';</script>"
    )
    err, secs = PD.decode_page(html)
    assert err is None
    assert [(s["title"], s["has_table"], s["table_has_tr"]) for s in secs] == [
        ("A", True, True), ("Notes", False, False), ("Empty", True, False), (None, True, True)]
    assert secs[0]["grid"] == [["h"]] and secs[3]["grid"] is None


def test_nested_sections_each_count_and_crlf():
    html = '<div class="innerCell"><h3>Out</h3>\r\n<div class="innerCell"><h3>In</h3><table><tr><td>v</td></tr></table></div></div>'
    _, secs = PD.decode_page(html)
    assert [s["title"] for s in secs] == ["Out", "In"]
    assert secs[0]["grid"] == secs[1]["grid"] == [["v"]]


def test_unreadable_page():
    assert PD.decode_page(None) == ("unreadable", [])


def test_odd_markup_costs_nothing_else():
    section = '<div class="innerCell"><h3>T</h3><table><tr><td{}>a</td></tr></table></div>'
    error, sections = PD.decode_page("<![foo[bar]]>" + section.format(""))
    assert error is None and sections[0]["grid"] == [["a"]]
    assert PD.decode_page(section.format(f' colspan="{"9" * 5000}"'))[0] == "span_too_wide"
    assert PD.decode_page(section.format(f' rowspan="{"9" * 5000}"'))[1][0]["grid"] == [["a"]]
    assert PD.decode_page(section.format(f' colspan="{"0" * 5000}1"'))[1][0]["grid"] == [["a"]]
