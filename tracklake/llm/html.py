"""Main text of web pages, from a stream of parser events.

The parser cuts a page into lines, one for each block of text, and leaves out
what its tags or names surely mark as something else than the article (menus,
adverts, reader comments and so on).  Each line has a ratio of text to tags.  The
ratios of a region (an article, or a container outside of one) are smoothed with
a Gaussian, and a threshold parts dense lines from sparse ones.  A region with a
dense line is content, with all its lines, the short ones too.

Forms and names such as "related" or "search" are doubtful: many pages lie in a
form as a whole, and an article can have a section "related-work".  What lies in
them forms regions of its own, which must be clearly denser to count.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body br center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
REGIONS = frozenset("body div section td main article".split())
NOT_TEXT = frozenset(
    "head title script style noscript template nav footer aside button select textarea iframe object svg canvas audio video menu dialog".split()
)
#: Words in a class, id or role that mark something else than the article; the second set counts outside of articles only.
NOT_ARTICLE = re.compile(
    r"(?:^|[^a-z0-9])(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|notification|popup|modal|newsletter|subscribe|"
    r"nav|navbar|navigation|menu|breadcrumbs?|sidebar|comments?|commentlist|disqus|respond|replies|footer|contentinfo|complementary)(?:$|[^a-z0-9])"
)
DOUBTFUL = re.compile(r"(?:^|[^a-z0-9])(?:search|social|share|sharing|related)(?:$|[^a-z0-9])")
#: Characters of text to a tag, smoothed, that a doubtful region needs.
CLEARLY_DENSE = 60
PAGE_HEADER = re.compile(r"(?:^|[^a-z0-9])(?:header|masthead|topbar|toolbar)(?:$|[^a-z0-9])")
#: An open element of the first kind ends where one of the second begins.
ENDS = {"p": BLOCKS - {"br"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}, "head": {"body"}}
ENDING = frozenset().union(*ENDS.values())
#: Where the parser stops looking for an element that ends.
SCOPES = frozenset("body div section article main table ul ol dl td blockquote aside nav footer header form".split())


_TAG_BEGIN = re.compile("<(?=[a-zA-Z/!?])")
_COMMENT_END = re.compile(r"--!?\s*>")


class LineParser(HTMLParser):
    """Collects ``lines``: text pieces, number of tags, and region of each."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int, bool]] = []  # tag, left out, region, in an article
        self.lines: list[list] = [[[], 0, 0]]
        self.regions = 0
        self.doubtful: set[int] = set()
        self.names = Counter()  # open elements by tag

    def read(self, page: str) -> None:
        """Parse a whole page. A tag that never ends is no text, as in browsers."""
        done = page.rfind(">") + 1
        self.feed(page[:done] + _TAG_BEGIN.split(page[done:], maxsplit=1)[0])
        self.close()

    def parse_comment(self, i, report=True):
        """Where the comment at ``i`` ends: with the page, if nothing closes it."""
        end = _COMMENT_END.search(self.rawdata, i + 2)
        return end.end() if end else len(self.rawdata)

    def parse_html_declaration(self, i):
        """Where the declaration at ``i`` ends, whatever it says."""
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def _end(self, at: int) -> None:
        self.names.subtract(element[0] for element in self.open[at:])
        del self.open[at:]

    def _line(self) -> None:
        region = self.open[-1][2] if self.open else 0
        if self.lines[-1][0]:
            self.lines.append([[], 0, region])
        self.lines[-1][2] = region

    def handle_starttag(self, tag, attrs):
        self.lines[-1][1] += 1
        if tag in BLOCKS and tag in VOID:
            self._line()
        if tag in VOID:
            return
        if tag in ENDING and any(self.names[name] and tag in enders for name, enders in ENDS.items()):
            for at in range(len(self.open) - 1, -1, -1):
                name = self.open[at][0]
                if tag in ENDS.get(name, ()):
                    self._end(at)
                    break
                if name in SCOPES:
                    break
        _, out, region, article = self.open[-1] if self.open else ("", False, 0, False)
        doubtful = tag == "form"
        if not out:
            out = tag in NOT_TEXT or tag == "header" and not article
            if attrs and not out:
                found = dict(attrs)
                names = " ".join(filter(None, (found.get("class"), found.get("id"), found.get("role")))).lower()
                if tag not in ("body", "html", "article", "main"):
                    out = bool(names and (NOT_ARTICLE.search(names) or not article and PAGE_HEADER.search(names)))
                    doubtful = doubtful or bool(names and DOUBTFUL.search(names))
                out = out or "hidden" in found or found.get("aria-hidden") == "true" or "display:none" in (found.get("style") or "").replace(" ", "")
        if doubtful or tag in REGIONS and not article:
            self.regions += 1
            # An article or main part is one wherever it lies.
            if doubtful or region in self.doubtful and tag not in ("article", "main"):
                self.doubtful.add(self.regions)
            region = self.regions
        self.open.append((tag, out, region, article or tag in ("article", "main")))
        self.names[tag] += 1
        if tag in BLOCKS:
            self._line()

    def handle_endtag(self, tag):
        self.lines[-1][1] += 1
        if self.names[tag]:
            self._end(next(at for at in range(len(self.open) - 1, -1, -1) if self.open[at][0] == tag))
        if tag in BLOCKS:
            self._line()

    def handle_data(self, data):
        if not (self.open and self.open[-1][1]):
            self.lines[-1][0].append(data)


_BELL = np.exp(-0.5 * np.arange(-2, 3) ** 2)


def main_text(page: str | None) -> str:
    """Text of the article on a page: blocks in order, white space as single spaces. Empty if the page has none."""
    parser = LineParser()
    parser.read(page or "")
    lines = [(text, tags, region) for parts, tags, region in parser.lines if (text := " ".join("".join(parts).split()))]
    if not lines:
        return ""
    ratio = np.array([len(text) / max(tags, 1) for text, tags, _ in lines])
    regions = np.array([region for _, _, region in lines])
    dense = set()
    order = np.argsort(regions, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(regions[order])) + 1):
        region, own = int(regions[own[0]]), ratio[own]
        smooth = np.convolve(own, _BELL)[2:-2] / np.convolve(np.ones(len(own)), _BELL)[2:-2]
        if smooth.max() >= (CLEARLY_DENSE if region in parser.doubtful else min(ratio.mean(), 20)):
            dense.add(region)
    return " ".join(text for text, _, region in lines if region in dense)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``page_id``, ``url`` and, in place of ``html``, the main ``text``; a null page has an empty one."""

    @F.pandas_udf("string")
    def extract(html):
        return html.map(main_text, na_action=None)

    return pages.select("page_id", "url", extract("html").alias("text"))


def page_texts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    texts = extract_main_text(spark.read.parquet(os.path.join(data_folder, "pages.parquet")))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
