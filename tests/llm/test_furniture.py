"""Site furniture goes, and text that only looks like it stays.  All texts are made up for the tests."""

import pytest

from aerolens.llm.html_text import main_text
from aerolens.llm.line_rules import LineRules


@pytest.mark.parametrize(
    "page,text",
    [
        ("<h1>Title</h1><p>Lead</p><article><p>Body</p></article>", "Title\n\nLead\n\nBody"),
        ("<p>Notice</p><h1>Title</h1><article><p>Body</p></article><p>After</p>", "Title\n\nBody"),
        ("<h1>Site</h1><p>Motto</p><article><h1>Title</h1><p>Body</p></article>", "Title\n\nBody"),
        ('<article><p>Body</p><div class="related-work">Others did so too.</div></article>', "Body\n\nOthers did so too."),
        ('<article><p>Body</p><div class="side-effects">Headaches.</div></article>', "Body\n\nHeadaches."),
        ('<article><p>Body</p><div class="share-buttons">Tell friends</div><div class="related_posts-3">More</div></article>', "Body"),
        ('<div class="site-footer">Imprint</div><div id="comment-17">First!</div><p>Text</p><div class="ad-300x250">Buy</div>', "Text"),
    ],
)
def test_pages(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    "line",
    [
        "He would log in each morning.", "They read more books than we did.", "Der Verein verwendet Cookies nur beim Backen zu Weihnachten.",
        "Elle voulait en savoir plus sur la ville.", "Quería leer más libros aquel verano.", "The share on offer was small.",
    ],
)
def test_sentences_stay(line):
    assert LineRules().passes(line, line.encode().split())


@pytest.mark.parametrize(
    "line",
    [
        "Log in", "Accept all cookies", "© 2020 All rights reserved.", "Read more", "Alle Rechte vorbehalten", "Mehr lesen",
        "Cookies akzeptieren", "Tous droits réservés", "Lire la suite", "Todos los derechos reservados", "Leer más »",
    ],
)
def test_furniture_goes(line):
    assert not LineRules().passes(line, line.encode().split())
