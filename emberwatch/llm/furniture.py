"""Tags, attribute keywords and text labels that identify boilerplate in web pages."""

import re
from functools import lru_cache

BOILERPLATE_TAGS = frozenset(
    {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
)

# Keywords matched against class, id and role attributes.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner"
    " breadcrumb breadcrumbs byline comment commentlist comments complementary consent contentinfo"
    " cookie cookies copyright dialog disclaimer discussion foot footer gdpr header login masthead"
    " menu meta modal nav navbar navigation newsletter notice pager pagination popup promo rail"
    " recommended related replies reply responses share sharing side sidebar signup social sponsor"
    " sponsored subscribe toolbar topbar trending widget".split()
)
# A class such as "has-sidebar" or "ad-free" describes the context, not the element itself.
_DESCRIPTIVE_NAME = re.compile(
    r"\b(?:has|with|no|category|tag)[-_]|(?:ads?|comments|share|sharing|sidebar)[-_]"
    r"(?:free|open|closed|enabled|disabled)$"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Labels for comment, ad and link sections in English, Spanish, French and German.
_LABEL_PATTERN = re.compile(
    r"[\W\d]*(?:(?:readers?'? |user )?comments?|replies|leave a (?:comment|reply)"
    r"|advert(?:isement)?s?|sponsored(?: \w+)?|share this(?: \w+)?|most (?:read|popular)"
    r"|(?:related|recent|popular) (?:articles|content|links|news|posts|stories)"
    r"|you (?:may|might) also like"
    r"|comentarios|publicidad|commentaires|publicité|kommentare|anzeige|werbung)[\W\d]*",
    re.IGNORECASE,
)
_MAX_LABEL_LENGTH = 40


@lru_cache(maxsize=1024)
def furniture_words(names: str) -> frozenset[str]:
    """Return the boilerplate keywords found in an element's classes, id and role."""
    tokens = (name for name in names.split() if not _DESCRIPTIVE_NAME.search(name))
    return _BOILERPLATE_WORDS.intersection(
        word.lower() for name in tokens for word in _NAME_WORD.findall(name)
    )


def is_boilerplate_label(text: str) -> bool:
    """Return whether the entire text is a label such as "3 comments" or "Advertisement"."""
    return len(text) <= _MAX_LABEL_LENGTH and _LABEL_PATTERN.fullmatch(text) is not None
