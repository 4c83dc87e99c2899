"""Reading HTML as browsers do where it is malformed."""

from __future__ import annotations

import re
from html.parser import HTMLParser

from pyspark.sql import Column
from pyspark.sql import functions as F

COMMENT = re.compile(r"<!--(?:-?>|.*?--!?>)", re.S)


class PageParser(HTMLParser):
    """The standard parser for pages that are fed whole.

    Declarations and sections that it doesn't know are comments up to the next
    ``>``; a comment that is never closed takes the rest of the page.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)

    def parse_comment(self, i, report=1):
        found = COMMENT.match(self.rawdata, i)
        return found.end() if found else len(self.rawdata)

    def parse_html_declaration(self, i):
        end = self.rawdata.find(">", i)
        if self.rawdata[i:i + 9].lower() == "<![cdata[":
            end = max(self.rawdata.find("]]>", i) + 2, end)
        return end + 1 if end > 0 else len(self.rawdata)


def decode_references(text: Column) -> Column:
    """Character references, named, decimal or hex, replaced by their characters; unreadable text stays as it is."""
    # The Java library knows all names of HTML 4, to which this one came later.
    known = F.replace(text, F.lit("&apos;"), F.lit("'"))
    decoded = F.call_function("try_reflect", F.lit("org.apache.commons.text.StringEscapeUtils"), F.lit("unescapeHtml4"), known)
    return F.when(text.contains("&"), F.coalesce(decoded, known)).otherwise(text)
