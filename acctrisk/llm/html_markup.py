"""Boilerplate penalties based on an element's tag and names. All are finite, so the minimum cut can override them."""

import re
from typing import NamedTuple


class Penalty(NamedTuple):
    """Log-odds cost of keeping an element's text: ``per_block`` for each block, plus ``once`` if any block is kept."""

    per_block: float
    once: float


NO_PENALTY = Penalty(0.0, 0.0)
# For an incidental keyword match. A few paragraphs outweigh it.
WEAK_PENALTY = Penalty(1.0, 4.5)
# For a class name with an ambiguous keyword. It takes many long paragraphs to outweigh it.
MODERATE_PENALTY = Penalty(2.5, 4.5)
# For a tag or name used only to mark text outside the article.
LANDMARK_PENALTY = Penalty(6.0, 3.0)

# Tags, and keywords in class names, ids and roles, that indicate an element's purpose.
CONTENT_TAGS = frozenset("article main".split())
LANDMARK_TAGS = frozenset("aside dialog footer form menu nav".split())
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_LANDMARK_WORDS = frozenset(
    """ad ads adsbygoogle alertdialog complementary consent contentinfo copyright disqus gdpr masthead modal navbar
    navigation pager pagination popup promo replies subscribe toolbar topbar""".split()
)
_AMBIGUOUS_WORDS = frozenset(
    """alert announcement dialog discussion feedback foot login notice recommended related reply respond responses
    search share sharing side signup skip social tags trending widget""".split()
)
# Matches the stem of "comments" in most European languages, but not "commentary".
_COMMENTS_PATTERN = r"(?:[ck]omm?ent(?!ary|ator)|комм?ент)"
# These stems also match inside compound names such as "cookiebar".
_LANDMARK_STEM_PATTERN = re.compile(
    rf"advert|banner|breadcrumb|{_COMMENTS_PATTERN}|cookie|footer|menu|nav\b|newsletter|sidebar|sponsor"
)
# Class name prefixes that describe an element's state or topic rather than its purpose.
_MODIFIERS = frozenset("category has is no tag topic with without".split())
# Matches headings of sections that follow the article, such as comments or related posts.
TRAILING_SECTION_PATTERN = re.compile(
    rf"[\W\d]*((readers?'? |users?'? )?({_COMMENTS_PATTERN}\w*|replies|responses)|leave a (comment|reply)"
    r"|(more|related) (articles|posts|stories))[\W\d]*",
    re.IGNORECASE,
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[^\W\dA-Z_]+|[A-Z]+")


class NameSignals(NamedTuple):
    """Signals derived from an element's classes, roles and id."""

    doubt: Penalty = NO_PENALTY
    is_content: bool = False
    is_header: bool = False
    is_thread: bool = False


NO_NAME_SIGNALS = NameSignals()


def classify_names(classes: str, element_id: str) -> NameSignals:
    """Classify an element by its classes, roles and id.

    Ambiguous keywords get a weaker penalty in ids, which are often link targets named after their topic.
    """
    penalty, is_content, is_header, is_thread = NO_NAME_SIGNALS
    for name, ambiguous_penalty in (
        *((name, MODERATE_PENALTY) for name in classes.split()),
        (element_id, WEAK_PENALTY),
    ):
        words = split_name(name)
        if _LANDMARK_WORDS.intersection(words) or any(
            map(_LANDMARK_STEM_PATTERN.search, words)
        ):
            name_penalty = LANDMARK_PENALTY
        else:
            name_penalty = (
                ambiguous_penalty
                if _AMBIGUOUS_WORDS.intersection(words)
                else NO_PENALTY
            )
        if len(words) > 1 and words[0] in _MODIFIERS:
            name_penalty = min(name_penalty, WEAK_PENALTY)
        else:
            is_content |= name_penalty == NO_PENALTY and not _CONTENT_WORDS.isdisjoint(
                words
            )
            is_header |= "header" in words
            is_thread |= bool(re.search(_COMMENTS_PATTERN, name.lower()))
        penalty = max(penalty, name_penalty)
    # Conflicting content and boilerplate names are inconclusive, so cap the penalty.
    return NameSignals(
        min(penalty, WEAK_PENALTY) if is_content else penalty,
        is_content,
        is_header,
        is_thread and not is_content,
    )


def split_name(name: str) -> list[str]:
    """Split a name such as "mainMenu" or "main-menu" into lowercase words."""
    return [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
