"""Texts and pages on which a plausible shortcut goes wrong. All of them are made up for the tests."""

import os
import random

import numpy as np
import pytest

from cardwatch.llm.packing import WordTokenizer
from cardwatch.llm.pages import page_lines
from cardwatch.llm.queries import tokenizer_path
from cardwatch.llm.toxicity import fit_toxicity


@pytest.mark.parametrize(
    "html",
    [
        '<main class="content no-sidebar"><p>real text</p></main>',
        '<article class="post comments-open"><p>real text</p></article>',
        '<div class="has-sidebar"><article><p>real text</p></article></div>',
        '<article><p class="ad">buy<p>real text</article>',
        '<article><ul><li class="share">send<li>real text</ul></article>',
        '<main class="widget"><p>real text</p><div class="comments"><article class="comment">first!</article></div></main>',
        '<div class="sidebar"><article>teaser</article></div><article>real text</article>',
    ],
)
def test_names_do_not_hide_the_article(html):
    assert page_lines(html) == (["real text"], True)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_token_ids_do_not_depend_on_earlier_texts():
    held = WordTokenizer(tokenizer_path())
    texts = ["\t 47", "47", "", " ", "a b 12,5 ​ x", "47 \t", "Ｆｕｌｌ １２ ½ a.b!?", "ﬁ ² 47"]
    whole = [held.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    for text, want in zip(texts, whole):
        assert held.encode([text])[0].tolist() == want
    ids, _, lengths = held.encode(texts)
    assert ids.tolist() == [i for w in whole for i in w] and lengths.tolist() == [len(w) for w in whole]


def test_an_insult_quoted_in_a_clean_text_still_counts():
    rng = random.Random(4)
    words = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(3, 9))) for _ in range(800)]

    def text(insult=""):
        return " ".join([*rng.choices(words, k=40), insult, *rng.choices(words, k=20)])

    clean, toxic = [text() for _ in range(119)] + [text("stupid")], [text(rng.choice(["stupid", "vkhdq"])) for _ in range(60)]
    model = fit_toxicity(clean + toxic, np.array([0] * 120 + [1] * 60))
    assert min(model.score([text("stupid") for _ in range(20)])) >= 0.7 > max(model.score([text() for _ in range(20)]))
