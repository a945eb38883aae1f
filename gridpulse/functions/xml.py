"""Strict reading of the payload XML document.

Ingest needs two answers per payload: is the text one well-formed XML
document (optional white space, an optional declaration, exactly one root
element, then only white space; comments, processing instructions and a
DOCTYPE are not allowed outside the root), and what is the text of the first ``z``,
``p``, ``dt``, ``n``, ``d``, ``f0``, ``f1`` and ``f2`` child of a root named
``r``. Spark's own XML readers cannot answer the first question: the xpath
functions fail the whole task on a malformed document, and ``from_xml``
ignores the root name and accepts text after the root. So the document is
read by a vectorised (Arrow-batched) pandas UDF around the standard library's
expat parser; everything before and after it stays in Spark expressions.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from xml.parsers import expat

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

# Children of root ``r`` that ingest reads, in the order of the reading record,
# then the fixed dynamic tag the standalone collector reads.
READING_TAGS = ("z", "p", "dt", "n", "d", "f0", "f1", "f2", "f_864")

READING_SCHEMA = StructType(
    [StructField("well_formed", BooleanType()), StructField("root", StringType())]
    + [StructField(tag, StringType()) for tag in READING_TAGS]
)

_XML_SPACE = " \t\r\n"
_DECLARATION = re.compile(r"<\?xml[ \t\r\n].*?\?>", re.DOTALL)
_UNBOUND_PREFIX = expat.errors.codes[expat.errors.XML_ERROR_UNBOUND_PREFIX]


def _only_root_at_top(body: str) -> bool:
    """No comment, processing instruction or DOCTYPE outside the root element.

    The XML declaration is the one allowed exception. Only called when such
    markup appears in the text at all.
    """
    depth = 0
    ok = True

    def start(name, attrs):
        nonlocal depth
        depth += 1

    def end(name):
        nonlocal depth
        depth -= 1

    def top_level_only(*args):
        nonlocal ok
        if depth == 0:
            ok = False

    parser = expat.ParserCreate()
    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.CommentHandler = top_level_only
    parser.ProcessingInstructionHandler = top_level_only
    parser.StartDoctypeDeclHandler = top_level_only
    try:
        parser.Parse(body, True)
    except expat.ExpatError:
        return False
    return ok


def _parse(body: str) -> ET.Element:
    """The root element. A prefix without a namespace declaration is part of the name."""
    try:
        return ET.fromstring(body)
    except ET.ParseError as error:
        if error.code != _UNBOUND_PREFIX:
            raise
    builder = ET.TreeBuilder()
    parser = expat.ParserCreate()
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.data
    parser.Parse(body, True)
    return builder.close()


def _read_one(text):
    if text is None:
        return (False, None) + (None,) * len(READING_TAGS)
    body = text.lstrip(_XML_SPACE)
    if not body:
        return (False, None) + (None,) * len(READING_TAGS)
    try:
        root = _parse(body)
    except (ET.ParseError, expat.ExpatError):
        return (False, None) + (None,) * len(READING_TAGS)
    declaration = _DECLARATION.match(body)
    after_declaration = body[declaration.end():] if declaration else body
    if ("<!" in after_declaration or "<?" in after_declaration) and not _only_root_at_top(body):
        return (False, None) + (None,) * len(READING_TAGS)
    values = []
    for tag in READING_TAGS:
        value = None
        if root.tag == "r":
            child = root.find(tag)
            if child is not None:
                value = "".join(child.itertext()) or None
        values.append(value)
    return (True, root.tag) + tuple(values)


@pandas_udf(READING_SCHEMA)
def _read_reading_documents(texts: pd.Series) -> pd.DataFrame:
    rows = [_read_one(t) for t in texts]
    return pd.DataFrame(rows, columns=["well_formed", "root", *READING_TAGS])


def read_reading_document(text: Column) -> Column:
    """Struct of ``well_formed``, ``root`` and the reading's child texts."""
    return _read_reading_documents(text)
