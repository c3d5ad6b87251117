"""Page extraction on small made-up pages, and the collection dedup laws."""

import datetime as dt

import pyarrow as pa

from branchlens.functions import html as H

T0 = dt.datetime(2025, 3, 2, 10, 43, 3)
PAGES_DDL = "seq bigint, page_kind string, bank_name string, city string, url string, html string, fetched_at timestamp_ntz"

# Made-up search page: three cards, one without a name, one with a broken rating.
SEARCH = """<html><body><div role="feed">
<div class="Nv2PK"><div class="lI9IFe"><a class="hfpxzc" href="https://maps.example.com/p/1?a=1&amp;b=2"></a></div>
 <div class="bfdHYd"><div class="qBF1Pd fontHeadlineSmall">  Agence Atlas </div>
 <div class="W4Efsd"><span class="MW4etd">4.2</span><span class="UY7F9">(37)</span></div>
 <div class="W4Efsd">Bank · 12 Rue Atlas · Open</div></div></div>
<div class="Nv2PK"><div class="lI9IFe"><a class="hfpxzc" href="https://maps.example.com/p/2"></a></div>
 <div class="bfdHYd"><div class="W4Efsd"><span class="MW4etd">4.2</span><span class="UY7F9">(1,234)</span></div>
 <div class="W4Efsd">5 Avenue Nord</div></div></div>
<div class="Nv2PK"><div class="lI9IFe"><a class="hfpxzc" href="https://maps.example.com/p/3"></a></div>
 <div class="bfdHYd"><div class="qBF1Pd fontHeadlineSmall">Agence Sud</div>
 <div class="W4Efsd"><span class="MW4etd">4,2</span><span class="UY7F9">(37)</span></div>
 <div class="W4Efsd">Open now</div></div></div>
</div></body></html>"""

# Made-up review page: field fallbacks and both ways of giving stars; the last card is truncated.
REVIEWS = """<html><body>
<div class="jftiEf" data-review-id="a"><div class="d4r55">More</div><button class="WEBjve">Sam</button>
 <span role="img" aria-label="4.5 stars"></span><span class="rsqaWe">2 weeks ago</span>
 <div class="MyEned"><span class="wiI7pd">Great &amp; friendly staff</span></div></div>
<div class="jftiEf" data-review-id="b"><div class="d4r55">More</div>
 <div class="DU9Pgb"><span class="hCCjke vzX5Ic"></span><span class="hCCjke vzX5Ic"></span><span class="hCCjke vzX5Ic"></span></div>
 <span class="wiI7pd">ok</span></div>
<div class="jftiEf" data-review-id="c"><span role="img" aria-label="stars"></span><span class="rsqaWe">New</span>
<div class="jftiEf" data-review-id="d"><span class="wiI7pd">inside another card</span></div>
"""

# Made-up place pages.
PLACE_LABEL = '<button data-item-id="address" aria-label="Address: 12 Rue Atlas, Rabat "></button>' \
              '<button data-item-id="phone" aria-label="Phone: 05 22 00 00 00"></button>'
PLACE_NESTED = '<div class="x" data-tooltip="Copy address"><div class="Io6YTe"> 5 Avenue Nord </div></div>'
PLACE_FRENCH = '<button aria-label="Adresse: 1 Rue X"></button>'


def pages(spark, rows):
    return spark.createDataFrame(rows, PAGES_DDL)


def test_selectors():
    root = H.parse('<div data-review-id="x"><div><div><div><span>deep</span></div></div></div></div>')
    assert [n.text() for n in H.select(root, "[data-review-id]>div>div>div>span")] == ["deep"]
    assert H.first(root, "span.none") is None
