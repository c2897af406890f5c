"""Hand-derived goldens: scalar rules, a 16-row CSV through cleaning and the warehouse,
one result page, the four encodings, and planted warehouse defects."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from immolake.functions import text as T
from immolake.operators import validate
from immolake.operators.clean import clean_listings

GOLDEN = {
    "parse_number": [
        (None, None), ("Prix non spécifié", None), ("m²", None), ("1 250 000 DH", 1250000.0),
        ("62,5 m²", 62.5), ("1.250.000", 1.25), ("1 250 000", 1.0), ("-40", 40.0),
        ("f3 85 m²", 385.0), ("3 pièces 85 m²", 3.0), ("٨٥ m²", 85.0),
    ],
    "parse_integer": [(None, None), ("studio", None), ("2,9 chambres", 2), ("7+ chambres", 7)],
    "standardize_city": [
        (None, None), ("", ""), ("\tCASA ", "Casablanca"), ("FÈS", "Fes"), ("tangier", "Tanger"),
        ("el JADIDA", "El Jadida"), ("m'diq", "M'Diq"),
    ],
    "city_from_text": [
        (None, None), ("Rabat ou Casablanca", "Casablanca"), ("Local professionnel", "Fes"),
        ("Appartement à Fès", None), ("Studio casa", None),
    ],
    "district_from_title": [
        (None, None), ("Maarif ou Bourgogne", "Bourgogne"), ("MERS SULTAN", "Mers Sultan"), ("Maârif", None),
    ],
}

SPLIT = [
    (None, (None, "Non renseigne")),
    ("Appartements dans casa, ain-sebaa, extra", ("Casablanca", "Ain-Sebaa")),
    ("Rabat, , agdal", ("Rabat", "Agdal")),
    ("Rabat,", ("Rabat,", "Non renseigne")),
    ("appartements dans rabat", ("Appartements Dans Rabat", "Non renseigne")),
    ("Appartements dans", ("", "Non renseigne")),
]


@pytest.mark.parametrize("rule", sorted(GOLDEN))
def test_scalar_rules(spark, rule):
    pairs = GOLDEN[rule]
    df = spark.createDataFrame([(x,) for x, _ in pairs], "s string")
    fn = getattr(T, rule)
    got = [r[0] for r in df.select(fn(F.col("s"))).collect()]
    assert got == [y for _, y in pairs]


def test_split_location(spark):
    df = spark.createDataFrame([(x,) for x, _ in SPLIT], "s string")
    got = [tuple(r[0]) for r in df.select(T.split_location(F.col("s"))).collect()]
    assert got == [y for _, y in SPLIT]


# Sixteen invented raw rows exercising dedup, parsing, imputation and filters.
GOLDEN_CSV = """title,price,location,surface,rooms,baths,link
Bel appartement,1250000,"Appartements dans Casablanca, Maarif",85 m²,2 chambres,1 sdb,u1
Doublon,999000,"Appartements dans Rabat, Agdal",70 m²,2 chambres,1 sdb,u1
,800 000 DH,"Appartements dans casa, ain-sebaa, extra","62,5 m²",,,u2
Duplex Hivernage Marrakech,2000000,,500 m²,3 chambres,2 salles de bain,u3
Maarif ou Bourgogne,100000,Appartements dans FÈS,10 m²,"2,9 chambres",1 sdb,u4
Local professionnel,102409,,200 m²,studio,1 sdb,u5
Vue mer,0,Appartements dans m'diq,50 m²,1 chambre,,u6
Virgule,600000,"Appartements dans Rabat,",60 m²,,,u7
Sans prix,,"Appartements dans Rabat, Agdal",70 m²,,,u8
Doublon valide,700000,"Appartements dans Rabat, Agdal",70 m²,,,u8
Sans lien,700000,"Appartements dans Rabat, Agdal",70 m²,,,
Appartement à Fès,700000,,70 m²,,,u9
Trop petit,700000,Appartements dans Agadir,"9,99 m²",,,u10
Trop grand,700000,Appartements dans Agadir,501 m²,,,u11
Sans surface,700000,Appartements dans Agadir,,,,u12
N/A,900000,"Appartements dans CASABLANCA, maarif",90 m²,2 chambres,1 sdb,u13
"""

EXPECTED_CLEAN = [
    (1, "u1", "Bel appartement", "Casablanca", "Maarif", "1250000.00", "85.00", 2, 1, "14705.88"),
    (2, "u2", "Annonce sans titre", "Casablanca", "Ain-Sebaa", "800000.00", "62.50", None, None, "12800.00"),
    (3, "u3", "Duplex Hivernage Marrakech", "Marrakech", "Hivernage", "2000000.00", "500.00", 3, 2, "4000.00"),
    (4, "u4", "Maarif ou Bourgogne", "Fes", "Bourgogne", "100000.00", "10.00", 2, 1, "10000.00"),
    (5, "u5", "Local professionnel", "Fes", "Non renseigne", "102409.00", "200.00", None, 1, "512.05"),
    (6, "u6", "Vue mer", "M'Diq", "Non renseigne", "0.00", "50.00", 1, None, "0.00"),
    (7, "u7", "Virgule", "Rabat,", "Non renseigne", "600000.00", "60.00", None, None, "10000.00"),
    (8, "u13", "Annonce sans titre", "Casablanca", "Maarif", "900000.00", "90.00", 2, 1, "10000.00"),
]


GOLDEN_PAGE = """<html><body>
<script>var t = '<a href="/appartements/0">not a card</a>';</script>
<a href="/fr/appartements/1"><p>Appartements dans Casablanca, Maarif</p>
  <p title="ignored">Calme &amp; clair, 90 m²</p><div>2 Chambres</div><div>1 SDB</div><div>85 m²</div>
  <p><span class="sc-3286ebc5-2 PuYkS">1&#8239;250&#8239;000</span> DH</p></a>
<a href="/fr/appartements/2"><p title="x">Studio dans résidence</p><p>Appartements dans Rabat</p>
  <p><span class="PuYkS sc-3286ebc5-2">Prix non spécifié</span></p></a>
<a href="/fr/appartements/3"><div>3 chambres, 2 salles de bain</div></a>
<a href="/fr/villas/4">Villa</a>
<a href="?o=2">2</a><a href="?o=3">3</a>
</body></html>"""
