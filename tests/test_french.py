"""Tests for the French stemmer, covering the algorithm's published sample and individual stemming rules."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfmark.functions.french import stem
from tests.support import plain
from tests.support.tables import load

PUBLISHED_SAMPLE = """
    continu continu, continua continu, continuait continu, continuant continu, continuation continu,
    continue continu, continué continu, continuel continuel, continuelle continuel,
    continuellement continuel, continuelles continuel, continuels continuel, continuer continu,
    continuera continu, continuerait continu, continueront continu, continuez continu, continuité continu,
    continuons continuon, contorsions contors, contour contour, contournait contourn, contourne contourn,
    contours contour, contractait contract, contractée contract, contradictoirement contradictoir,
    contradictoires contradictoir, contraindre contraindr, contraint contraint, contraintes contraint,
    contraire contrair, contraria contrari, main main, mains main, maintenaient mainten, maintenant mainten,
    maintenir mainten, maintenue maintenu, maintien maintien, maintint maintint, maire mair, mairie mair,
    mais mais, maïs maï, maison maison, maisons maison, maître maîtr, maîtresses maîtress, majesté majest,
    majestueuse majestu, majestueusement majestu, majestueux majestu, majeur majeur, majeure majeur,
    majordome majordom, majorité major, mal mal, malacca malacc, maladies malad, maladive malad
"""
STEMMING_RULE_CASES = """
    chevaux cheval, chapeaux chapeau, les le, méthodologie méthodolog, révolution révolu,
    différence différent, communication commun, indication indiqu, relativement relat, premièrement premi,
    responsabilité respons, amabilité amabl, publicité publiqu, significatif signif, heureuse heureux,
    établissement établ, suffisamment suffis, évidemment évident, confusément confus, finissaient fin,
    mangeait mang, essayer essai, commença commenc, première premi, ambiguë ambigu, ancienne ancien,
    pareille pareil, complète complet, jouer jou, ennuie ennui, yeux yeux, quand quand, paris paris,
    colis colis, tapis tapis
"""


@pytest.mark.parametrize(
    "pairs", [PUBLISHED_SAMPLE, STEMMING_RULE_CASES], ids=["sample", "rules"]
)
def test_known_stems(pairs):
    expected = dict(pair.split() for pair in pairs.split(","))
    assert {word: stem(word) for word in expected} == expected


def test_catalogue_stems_cover_stored_vocabulary(supplied_dir):
    folder = supplied_dir.replace("sf0.01", "sf0.1")
    stems = {
        term
        for listing in load(folder, "product_features")
        for term in plain.terms(listing)
    }
    assert set(plain.StoredModel(folder).idf) <= stems


@given(st.text("aeiouyqéèëçmnstrxl_ж", min_size=1, max_size=14))
def test_stem_is_non_empty_lowercase_and_no_longer_than_input(word):
    assert 0 < len(stem(word)) <= len(word)
    assert stem(word) == stem(word).lower()
