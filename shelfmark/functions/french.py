"""The classic Snowball stemmer for French, implemented from Martin Porter's published description.

Following its notation, ``I``, ``U`` and ``Y`` mark vowels treated as consonants, and RV, R1 and R2 are the regions
at the end of a word within which a suffix must match.
"""

from __future__ import annotations

import re
from functools import lru_cache

_VOWELS = "aeiouyâàëéêèïîôûù"
_V, _C = f"[{_VOWELS}]", f"[^{_VOWELS}]"

_SEMIVOWEL = re.compile(f"{_V}([ui](?={_V})|y)|(y)(?={_V})|q(u)")
_BEFORE_RV = re.compile(f"{_V}{_V}.|par|col|tap|.{_C}*{_V}")
_SYLLABLE_END = re.compile(_V + _C)
_LAST_ACCENT = re.compile(f"[éè](?={_C}+$)")


def _endings(text: str) -> frozenset[str]:
    return frozenset(text.split())


# The algorithm's suffix lists. Step 1 suffixes are keyed by the rule that handles them.
_STEP_1_SUFFIXES = {
    "ance": "ance iqUe isme able iste eux ances iqUes ismes ables istes",
    "ation": "atrice ateur ation atrices ateurs ations",
    "logie": "logie logies",
    "usion": "usion ution usions utions",
    "ence": "ence ences",
    "ement": "ement ements",
    "ité": "ité ités",
    "if": "if ive ifs ives",
    "eaux": "eaux",
    "aux": "aux",
    "euse": "euse euses",
    "issement": "issement issements",
    "amment": "amment",
    "emment": "emment",
    "ment": "ment ments",
}
_RULE_BY_SUFFIX = {
    suffix: rule
    for rule, suffixes in _STEP_1_SUFFIXES.items()
    for suffix in suffixes.split()
}
_R2_REPLACEMENTS = {"ance": "", "logie": "log", "usion": "u", "ence": "ent"}
_I_VERB_SUFFIXES = _endings(
    "îmes ît îtes i ie ies ir ira irai iraIent irais irait iras irent irez iriez irions irons iront is "
    "issaIent issais issait issant issante issantes issants isse issent isses issez issiez issions issons it"
)
_E_VERB_SUFFIXES = _endings(
    "é ée ées és èrent er era erai eraIent erais erait eras erez eriez erions erons eront ez iez"
)
_A_VERB_SUFFIXES = _endings(
    "âmes ât âtes a ai aIent ais ait ant ante antes ants as asse assent asses assiez assions"
)
_OTHER_VERB_SUFFIXES = _E_VERB_SUFFIXES | _A_VERB_SUFFIXES | {"ions"}
_RESIDUAL_SUFFIXES = _endings("ion ier ière Ier Ière e ë")
_DOUBLE_CONSONANT_SUFFIXES = ("enn", "onn", "ett", "ell", "eill")
_MAX_SUFFIX_LENGTH = len("issements")


class _Word:
    """A word being stemmed, with the start offsets of its RV, R1 and R2 regions."""

    __slots__ = ("text", "rv", "r1", "r2")

    def __init__(self, text: str) -> None:
        self.text = _mark_semivowels(text)
        self.rv = self._end_of(_BEFORE_RV.match(self.text))
        self.r1 = self._end_of(_SYLLABLE_END.search(self.text))
        self.r2 = self._end_of(_SYLLABLE_END.search(self.text, self.r1))

    def _end_of(self, match: re.Match[str] | None) -> int:
        return match.end() if match else len(self.text)

    def longest(
        self, suffixes: frozenset[str] | dict[str, str], region: int = 0
    ) -> str:
        """Return the longest of ``suffixes`` that matches within the region, or '' if none does."""
        for start in range(
            max(region, len(self.text) - _MAX_SUFFIX_LENGTH), len(self.text)
        ):
            if self.text[start:] in suffixes:
                return self.text[start:]
        return ""

    def cut(self, suffix: str, region: int = 0, put: str = "") -> bool:
        """Replace ``suffix`` with ``put`` if it matches within the region, and return whether it matched."""
        if not self.text.endswith(suffix, region):
            return False
        self.text = self.text[: -len(suffix)] + put
        return True

    def follows(self, suffix: str, *, vowel: bool, region: int = 0) -> bool:
        """Check whether a vowel (a non-vowel if ``vowel`` is false) precedes ``suffix`` within the region."""
        position = len(self.text) - len(suffix) - 1
        return position >= region and (self.text[position] in _VOWELS) == vowel


def _mark_semivowels(text: str) -> str:
    position = 0
    while match := _SEMIVOWEL.search(text, position):
        position = match.start(match.lastindex)
        text = text[:position] + text[position].upper() + text[position + 1 :]
    return text


def _remove_standard_suffix(word: _Word) -> bool:
    """Apply step 1. Adverb rules shorten the word but return False, since they may expose a verb suffix."""
    suffix = word.longest(_RULE_BY_SUFFIX)
    rule = _RULE_BY_SUFFIX.get(suffix)
    if rule in _R2_REPLACEMENTS:
        return word.cut(suffix, word.r2, _R2_REPLACEMENTS[rule])
    match rule:
        case "ation" | "ement" | "ité" | "if":
            removed = word.cut(suffix, word.rv if rule == "ement" else word.r2)
            if removed:
                _remove_inner_suffix(word, rule)
            return removed
        case "eaux":
            return word.cut(suffix, put="eau")
        case "aux":
            return word.cut(suffix, word.r1, "al")
        case "euse":
            return word.cut(suffix, word.r2) or word.cut(suffix, word.r1, "eux")
        case "issement":
            return word.follows(suffix, vowel=False) and word.cut(suffix, word.r1)
        case "amment" | "emment":
            word.cut(suffix, word.rv, suffix[0] + "nt")
        case "ment" if word.follows(suffix, vowel=True, region=word.rv):
            word.cut(suffix)
    return False


def _remove_inner_suffix(word: _Word, outer_suffix: str) -> bool:
    """Remove or replace any suffix exposed when step 1 strips ``outer_suffix``."""
    r2 = word.r2
    if outer_suffix == "ement":
        if word.cut("iv", r2):
            return word.cut("at", r2)
        return (
            any(word.cut(suffix, r2) for suffix in ("eus", "abl", "iqU"))
            or word.cut("eus", word.r1, "eux")
            or any(word.cut(suffix, word.rv, "i") for suffix in ("ièr", "Ièr"))
        )
    if outer_suffix == "ité" and (
        word.cut("abil", r2) or word.cut("abil", put="abl") or word.cut("iv", r2)
    ):
        return True
    if outer_suffix == "if" and not word.cut("at", r2):
        return False
    return word.cut("ic", r2) or word.cut("ic", put="iqU")


def _remove_verb_suffix(word: _Word) -> bool:
    """Apply steps 2a and 2b."""
    suffix = word.longest(_I_VERB_SUFFIXES, word.rv)
    if suffix and word.follows(suffix, vowel=False, region=word.rv):
        return word.cut(suffix)
    suffix = word.longest(_OTHER_VERB_SUFFIXES, word.rv)
    if suffix in _A_VERB_SUFFIXES:
        return word.cut("e" + suffix, word.rv) or word.cut(suffix)
    return bool(suffix) and word.cut(suffix, word.r2 if suffix == "ions" else word.rv)


def _remove_residual_suffix(word: _Word) -> None:
    """Apply step 4."""
    if len(word.text) > 1 and word.text[-2] not in "aiouès":
        word.cut("s")
    match suffix := word.longest(_RESIDUAL_SUFFIXES, word.rv):
        case "ion" if word.text.endswith(("sion", "tion"), word.rv):
            word.cut(suffix, word.r2)
        case "ier" | "ière" | "Ier" | "Ière":
            word.cut(suffix, put="i")
        case "e":
            word.cut(suffix)
        case "ë":
            word.cut("guë", word.rv, "gu")


@lru_cache(maxsize=1 << 18)
def stem(lower_case_word: str) -> str:
    """Return the stem of a lowercase word. Each Python worker keeps its own LRU cache of results."""
    word = _Word(lower_case_word)
    if not (_remove_standard_suffix(word) or _remove_verb_suffix(word)):
        _remove_residual_suffix(word)
    elif not word.cut("Y", put="i"):
        word.cut("ç", put="c")
    undoubled = (
        word.text[:-1] if word.text.endswith(_DOUBLE_CONSONANT_SUFFIXES) else word.text
    )
    return (
        _LAST_ACCENT.sub("e", undoubled)
        .replace("I", "i")
        .replace("U", "u")
        .replace("Y", "y")
    )
