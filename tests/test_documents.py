"""Grid and page extraction on small made-up documents and pages."""

from pyspark.sql import functions as F
from berthline.sources.html import first_matching_link, html_table_rows
from berthline.sources.tables import SCHEMAS


def grid(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["sheet_cells"])


def pages(spark, rows):
    return spark.createDataFrame([(i, u, c, None, bytearray(b)) for i, u, c, b in rows], SCHEMAS["port_pages"])


def test_links_are_read_by_attribute_name_and_quotes(spark):
    links = {"bare": '<a class=x href=doc.pdf target=_blank>', "data": '<a data-href="bad" href="good">', "apostrophe": """<a title='a > b' href="it's.pdf">""",
             "single": "<A HREF = 'one.pdf' >", "other": '<a data-href="bad">', "abbr": '<abbr href="bad">'}
    html = "".join(f"{tag}{name} line</a>" for name, tag in links.items())
    page = spark.createDataFrame([(1, "https://p.test/x/", "utf-8", html.encode())], "page_id long, url string, charset string, body binary")
    got = {r.target: r.url for r in first_matching_link(page, [f"{n.upper()} LINE" for n in links]).collect()}
    assert got == {"BARE LINE": "https://p.test/x/doc.pdf", "DATA LINE": "https://p.test/x/good", "APOSTROPHE LINE": "https://p.test/x/it's.pdf",
                   "SINGLE LINE": "https://p.test/x/one.pdf"}


def test_first_matching_link(spark):
    html = ('<ul><li><a href="/x.pdf">Manobras</a></li><li><a class="l" href="docs/a.pdf">  Line Up de '
            'Carga <b>Geral</b> 1 </a></li><li><a href="//f.test/b.pdf">LINE UP DE CARGA GERAL 2</a></li></ul>')
    p = pages(spark, [(1, "https://h.test/r/lista.html", "utf-8", html.encode())])
    got = first_matching_link(p, ["LINE UP DE CARGA GERAL", "LINE UP DE GRANÉIS"]).collect()
    assert [(r.target, r.link_text, r.url, r.safe_name) for r in got] == [
        ("LINE UP DE CARGA GERAL", "LINE UP DE CARGA GERAL 1", "https://h.test/r/docs/a.pdf", "LINE UP DE CARGA GERAL 1")]


def test_second_table_drops_empty_rows_and_columns(spark):
    html = ("<table><tr><td>top</td></tr></table><table><tr><th>Data</th><th></th><th>Manobra</th></tr>"
            "<tr><td>01/01</td><td></td><td>Mudança – fundeio</td></tr><tr><td></td><td> </td><td></td></tr>"
            "<tr><td>02/01</td><td></td></tr></table>")
    p = pages(spark, [(7, "https://h.test/m.asp", "windows-1252", html.encode("cp1252"))])
    got = sorted((r.row_index, r.column, r.value) for r in html_table_rows(p, 2).collect())
    assert got == [(1, "Data", "01/01"), (1, "Manobra", "Mudança – fundeio"), (2, "Data", "02/01"), (2, "Manobra", None)]
