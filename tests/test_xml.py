"""Which texts are one well-formed XML document, on made-up documents."""

from __future__ import annotations

from gridpulse.functions.xml import read_reading_document

DOCUMENTS = {
    '<?xml version="1.0"?><r><n>A</n></r>': (True, "r", "A"),
    '<?xml-stylesheet href="a.css"?><r><n>A</n></r>': (False, None, None),
    '<?xml version="1.0"?><?xml-stylesheet href="a.css"?><r/>': (False, None, None),
    "<r><?xml-stylesheet a?><n>A</n></r>": (True, "r", "A"),
    "<a:b/>": (True, "a:b", None),
    "<r><q:x>1</q:x><n>A &lt; B</n></r>": (True, "r", "A < B"),
    "<r><q:x>1</q:x><n>A</r>": (False, None, None),
    "<a:b/><!-- after the root -->": (False, None, None),
    '<a:b c="1" c="2"/>': (False, None, None),
}


def test_well_formed_documents(spark):
    texts = spark.createDataFrame([(t,) for t in DOCUMENTS], "text string")
    rows = texts.select("text", read_reading_document(texts.text).alias("doc")).collect()
    assert {r.text: (r.doc.well_formed, r.doc.root, r.doc.n) for r in rows} == DOCUMENTS
