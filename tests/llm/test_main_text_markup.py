"""Article text that looks like something else by its markup stays, and broken pages take no longer than others."""

import time

import pytest

from tickwright.llm.main_text import main_text

STORY = "The story goes on for a while and has a few more words to say here."

KEPT = {
    "scripts without blanks": ('<nav><a href="/">Home</a></nav><article><p>山路很长。</p><p>他们走了三天才到村子。</p></article><a href="/x">back home</a>',
                               "山路很长。\n他们走了三天才到村子。"),
    "a class with hidden in it": (f'<div class="body hidden md:block"><p>{STORY}</p></div>', STORY),
    "a title with hidden in it": (f'<article><p><a title="the hidden valley">The valley</a> {STORY}</p></article>', f"The valley {STORY}"),
    "headings named for their topic": (f'<article><h2 id="social-history">Social history</h2><h2 id="notice-periods">Notice periods</h2><p>{STORY}</p></article>',
                                       f"Social history\nNotice periods\n{STORY}"),
    "other attributes": (f'<article><p data-id="menu">First.</p><p>{STORY}</p></article>', f"First.\n{STORY}"),
    "a formula": (f"<article><p>{STORY} As <math><mi>a</mi><mo>=</mo><mn>2</mn></math> holds.</p></article>", f"{STORY} As a=2 holds."),
}


@pytest.mark.parametrize("case", KEPT)
def test_text_is_kept(case):
    page, text = KEPT[case]
    assert main_text(page, {}) == text


def test_hidden_parts_are_left_out():
    hidden = ["hidden", 'hidden="hidden"', 'aria-hidden="true"', "style='color:red; display: none'", 'class="cookie-notice"', 'id="sidebar"']
    for attributes in hidden:
        assert main_text(f"<article><p>{STORY}</p><div {attributes}>Not this.</div></article>", {}) == STORY


def test_open_tags_take_time_in_proportion():
    started = time.monotonic()
    assert main_text("<div>" * 20_000 + STORY, {}) == STORY
    assert time.monotonic() - started < 20
