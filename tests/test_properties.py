"""Property tests over generated text: cleaning laws hold for any input strings."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from estately.operators import clean as C
from helpers import listing, listings_df

texts = st.one_of(st.none(), st.text(alphabet=st.characters(
    blacklist_categories=("Cs",)), max_size=12), st.sampled_from(["", " ", "  \t", " x "]))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(texts, texts, texts), min_size=1, max_size=6))
def test_cleaning_laws_hold_for_any_text(spark, values):
    rows = [listing(property_id=f"p{i}", locality=a, address=b, photos=c)
            for i, (a, b, c) in enumerate(values)]
    df = listings_df(spark, rows)
    once = C.clean_listings(df)
    got = once.select("locality", "address", "photos").collect()
    assert len(got) == len(rows)
    for r in got:
        for v in r:
            assert v is not None and v != ""
            if v.isascii():
                assert v == v.lower()
            assert not v.startswith(" ") and not v.endswith(" ")
    assert sorted(C.clean_listings(once).collect()) == sorted(once.collect())
