"""Main text of awkward pages.  All pages are made up for the tests."""

import time

import pytest

from twinstate.llm import main_text

TEXT = "The wind farm was rebuilt after the storm, and its turbines have turned without a pause since then."


@pytest.mark.parametrize("page, want", [
    (f"<form><div><p>{TEXT}</p></div></form>", TEXT),
    (f'<form id="aspnet"><input type="hidden"><input name="q"><div><p>{TEXT}</p><p>{TEXT}</p><p>{TEXT}</p></div>', " ".join([TEXT] * 3)),
    (f"<article><p>{TEXT}</p></article><form><label>Subscribe to our letter</label><input name=a></form>", TEXT),
    (f'<article><p>{TEXT}</p><p class="social-history">Before.</p><p class="alert-level">High.</p></article>', f"{TEXT} Before. High."),
    (f'<article><p>{TEXT}</p><section id="related-work"><p>{TEXT}</p></section></article>', f"{TEXT} {TEXT}"),
    (f'<article><p>{TEXT}</p><div class="related-posts">More to read</div><div id="comments-wrapper">So true!</div></article>', TEXT),
    (f"<article><p>{TEXT} <math><msup><mi>v</mi><mn>3</mn></msup></math> counts.</p></article>", f"{TEXT} v3 counts."),
    (f"<article><p title=\"a > b\">{TEXT}</p><p title='>odd</p><p>End.</p></article>", f"{TEXT} odd End."),
])
def test_article_text_is_kept(page, want):
    assert main_text.main_text(page) == want


@pytest.mark.parametrize("part", ["<a ", "<head>", "<a \"'>", "<!-- ", "<p title=\"", "<form>", "<aside>", "<script>", "</", "<div class='ad'>", "&", "<p>x"])
def test_broken_markup_takes_little_time(part):
    start = time.process_time()
    main_text.main_text(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 5
