"""Which web addresses to crawl: explicit rules first, then a score of the words in host and path.

A rule names a host, which covers all its subdomains, and the beginning of a path; of several
that fit, the longest decides. Other addresses are judged by their words. Host names run
words together, so each name is split by a unigram model (Viterbi: the split with the most
likely words), counted on the paths of all addresses, on texts if there are any, and on the
labelled names below. Multinomial naive Bayes, counted on the labelled names, then compares
how likely the words of host and path are among unwanted and among ordinary sites.

Odd input: a null address, or one without ``://``, has an empty host and path, fits no rule
and is allowed; words that no labelled name holds speak for neither side; repeated rows are
judged alike; an empty table gives an empty result; other columns play no part.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Names of unwanted sites: gambling, adult, fake goods, pills, loans, quick money, adverts, link farms, pirated files.
UNWANTED_NAMES = """
casino bonus, online casino, free casino games, casino royale, sports bets, bet and win, betting tips, poker jackpot, poker room, lucky
slots, slots win, slot machines, free spins, roulette online, roulette wheel, lottery win, win free cash, mega jackpot, online gambling,
gambling sites, gambling bonus, gamble now, best casinos, best odds, baccarat online, live baccarat, blackjack table, bingo bonus, craps
dice, sportsbook odds, bookmaker odds, wager bonus, bettor picks, high roller vip, keno lotto, lotto winner, jackpots daily, casinos
online, bets today, diet pills, pills online, pharmacy discount, cheap meds, buy viagra, weight loss pills, generic cialis, buy xanax,
tramadol online, levitra pills, steroids shop, slimming pills, male enhancement, penis enlargement, no prescription meds, valium online,
ambien online, adult site, adult chat, adult dating, adult video, adult movies, adult toys, adult tube, adult pics, adult webcams, adult
stars, adult blog, casino blog, spam blog, sex chat, sex cams, hot girls, live cams, xxx video, porn tube, free porn, escort girls, nude
girls, nude pics, naked girls, naked cams, erotic stories, erotica video, milf porn, hentai tube, fetish cams, webcam girls, camgirls
live, hookup tonight, sexy singles, horny singles, strip club cams, stripper cams, escorts vip, hardcore xxx, nudes leaked, replica
watches, cheap replica bags, replica rolex, fake rolex, rolex cheap, fake gucci, gucci outlet cheap, vuitton replica, counterfeit bags,
knockoff handbags, fake passport, fake diploma, buy diploma, payday loans, fast loans, instant cash loans, easy cash, bad credit loans,
payday advance, loan approval instant, debt relief fast, crypto profit, bitcoin doubler, get rich fast, make money fast, forex signals,
forex profit, binary options, crypto airdrop, passive income, double your bitcoin, millionaire secret, earn cash online, ads click, ad
server, ads network, banner ads, pop ads, click track, track pixel, affiliate clicks, popunder ads, popup ads, adserver click, clickbait
ads, ad tracker, doorway pages, tracking pixel, affiliate offers, link farm, spam mail, spam links, seo links, buy backlinks, cheap seo,
buy followers, buy likes, backlinks cheap, free gift cards, win phone, prize winner, claim your prize, free giveaway, giveaway prize, free
iphone, free vbucks, survey rewards, warez download, crack serial keys, keygen download, torrent warez, cracked software, cracked games,
pirated movies, nulled scripts, torrents free, serial keygen, free hacks, cheats hacks
"""
#: Names of ordinary sites.
ORDINARY_NAMES = """
city news, daily news, evening post, weather today, sports news, football club, tennis club, rowing club, town library, public library,
city museum, art museum, history museum, science journal, physics journal, medical journal, open science, the times, the post, the herald,
garden tips, garden club, cooking school, bread and butter, easy recipes, my recipes, family recipes, home and garden, travel guide, city
guide, mountain guide, hotel by the lake, river boat tours, bus times, train times, city transport, school board, high school, music
school, language school, state university, university press, open university, student union, book shop, book club, book reviews, film
reviews, film club, music reviews, game reviews, phone reviews, computer club, code academy, free software, open source, software library,
software download, data science, map of the world, world atlas, world health, health centre, children hospital, animal hospital, doctor
and nurse, pharmacy museum, farm shop, organic farm, dairy farm, wood and stone, stone bridge, bike repair, car repair, race track, bank
of the north, credit union, tax office, job centre, law office, court reports, city council, parliament today, election results, blog
about birds, bird watch, bee keeper, dog training, cat lovers, photo blog, travel blog, video archive, radio archive, live music, live
concerts, online dictionary, online encyclopedia, online courses, charity run, rescue team, fire brigade, sea and coast, harbour office,
wind power, solar power, energy agency, video lectures, chat with experts, gift shop, best books, best practice, best of the city, daily
bread, watch repair, watch museum, clock maker, table tennis, card games, board games, video games, game studio, wheel and tyre, cheap
flights, cheap travel, free museum days, free lessons, hot soup, hot springs, single parents, girls school, girls football, boys choir,
women health, men health, adult education, sex education, health advice, prescription advice, pharmacy school, hospital pharmacy, weight
training, home loans, student loans, credit report, money advice, income tax, tax advice, savings bank, investment news, business news,
market news, stock market, cash and coin museum, gift ideas, phone repair, mobile phones, web design, web server, mail server, network
security, software scripts, keys and locks, machine tools, washing machines, vip lounge airport, royal palace, royal society, strip of
land, outlet store, hand made bags, leather bags, fashion news, passport office, diploma courses, survey of the land, movies today, movie
reviews, stories for children, short stories, pages of history, links golf, golf club, swimming club, chess club, dance school, theatre
tickets, concert hall, opera house, orchestra concerts, jazz club, national park, forest walks, camping guide, ski resort, island ferry,
railway history, airport transfer, taxi service, road works, police station, army museum, church choir, temple garden, wedding flowers,
baby names, family tree, pet care, horse riding, fish market, wine tasting, coffee house, tea room, pizza kitchen, bakery shop, vegetable
garden, plant nursery, furniture maker, paint and paper, building supplies, house plans, city architects, engineering college, chemistry
lab, biology notes, maths lessons, english grammar, german lessons, french lessons, translation service, news archive, press office,
magazine shop, radio station, television guide, government services, embassy office, human rights, legal advice, insurance advice, pension
office, labour union, trade fair, export office, steel works, water supply, waste collection, climate research, ocean research, space
agency, astronomy club, weather station
"""


#: Sightings that every word has on either side from the start.
SMOOTHING = 0.3
#: Words counted on the tables that the unigram model takes: so many of the most frequent, of a length that tells them from stray letters.
COUNTED_WORDS = 50_000
COUNTED_LENGTHS = 3, 20


class Rule(NamedTuple):
    """``verdict`` for all addresses below ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


class NameModel(NamedTuple):
    """Log probabilities of words, and how much each word speaks for an unwanted site."""

    words: dict[str, float]
    unknown: float
    longest: int
    prior: float
    weights: dict[str, float]


def count_words(texts: DataFrame) -> dict[str, int]:
    """The most frequent words in all string columns of ``texts``."""
    words = F.explode(F.split(F.lower(F.concat_ws(" ", *texts.columns)), r"[^\p{L}]+"))
    counted = (texts.select(words.alias("word")).where(F.length("word").between(*COUNTED_LENGTHS))
               .groupBy("word").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "word").limit(COUNTED_WORDS))
    return {r.word: r.n for r in counted.collect()}


def fit(unwanted: str = UNWANTED_NAMES, ordinary: str = ORDINARY_NAMES, counted: dict[str, int] | None = None) -> NameModel:
    """Count both models on names written as separate words; ``counted`` words and labelled ones weigh alike in splits."""
    names = [[name.split() for name in text.split(",")] for text in (unwanted, ordinary)]
    bad, good = (Counter(word for name in side for word in name) for side in names)
    total = bad + good
    size = total.total()
    bad_total, good_total = (side.total() + SMOOTHING * len(total) for side in (bad, good))
    weights = {w: math.log((bad[w] + SMOOTHING) / bad_total) - math.log((good[w] + SMOOTHING) / good_total) for w in total}
    shares = {w: n / size for w, n in total.items()}
    if counted:
        seen = sum(counted.values())
        shares = {w: (shares.get(w, 0.0) + counted.get(w, 0) / seen) / 2 for w in shares.keys() | counted.keys()}
    return NameModel({w: math.log(share) for w, share in shares.items()}, math.log(min(shares.values())), max(map(len, shares)),
                     math.log(len(names[0]) / len(names[1])), weights)


def split_name(name: str, model: NameModel) -> list[str]:
    """The most likely words of a name written as one; an unknown stretch stays whole.

    An unknown word costs a factor of ten per letter, so it is taken only where no known
    words fit.
    """
    # Best score and last cut of each beginning, apart for those that end in an unknown word.
    best = [(0.0, 0)] + [(-math.inf, 0)] * len(name)
    open_ended = [(-math.inf, 0)] * (len(name) + 1)
    letter = math.log(10)
    for end in range(1, len(name) + 1):
        begun, went_on = best[end - 1][0] + model.unknown - letter, open_ended[end - 1][0] - letter
        open_ended[end] = (begun, end - 1) if begun >= went_on else (went_on, open_ended[end - 1][1])
        best[end] = open_ended[end]
        for start in range(max(0, end - model.longest), end):
            known = model.words.get(name[start:end])
            if known is not None and best[start][0] + known > best[end][0]:
                best[end] = (best[start][0] + known, start)
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def address_words(address: str, model: NameModel) -> list[str]:
    """The words of a host or path: its runs of letters, each split further."""
    return [word for name in re.findall(r"[^\W\d_]+", address.lower()) for word in split_name(name, model)]


def unwanted_odds(words: list[str], model: NameModel) -> float:
    """Log-odds that an address with these words is unwanted."""
    return model.prior + sum(model.weights.get(word, 0.0) for word in words)


def host_and_path(url):
    """Columns (host, path) of an address; both empty where it is null or lacks ``://``."""
    def part(pattern):
        return F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))

    host = part(r"(?s)^.*?://([^/?#]*)")
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), part(r"(?s)^.*?://[^/?#]*([^?#]*)")


def judge(pages: DataFrame, rules: list[Rule], url_col: str = "url", texts: DataFrame | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, the deciding ``rule`` or null, and ``verdict``: allow or block.

    ``texts`` has one string column, whose words help to split names. The rules become one
    expression; a list of some thousands still fits.
    """
    paths = pages.select(host_and_path(F.col(url_col))[1].alias("text"))
    model = fit(counted=count_words(paths if texts is None else paths.union(texts)))

    @F.pandas_udf("boolean")
    def unwanted(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        hosts: dict[str, float] = {}
        for batch in batches:
            found = []
            for host, path in zip(*batch):
                if host not in hosts:
                    if len(hosts) > 100_000:
                        hosts.clear()
                    hosts[host] = unwanted_odds(address_words(host, model), model)
                found.append(hosts[host] + unwanted_odds(address_words(path, model), model) - model.prior > 0)
            yield pd.Series(found, dtype=bool)

    host, path = host_and_path(F.col(url_col))
    added = ("host", "path", "rule", "verdict")
    rows = pages.select(*[c for c in pages.columns if c not in added or c == url_col], host.alias("host"), path.alias("path"))

    def fits(rule):
        return ((F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")) & F.col("path").startswith(rule.path)

    rules = sorted(rules, key=lambda r: len(r.host + r.path), reverse=True)
    ruled = F.coalesce(*[F.when(fits(r), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in rules],
                       F.lit(None).cast("struct<rule: string, verdict: string>"))
    own = F.when(unwanted("host", "path"), "block").otherwise("allow")
    return (rows.withColumn("ruled", ruled).withColumn("own", own)
            .select(*rows.columns, F.col("ruled.rule").alias("rule"), F.coalesce("ruled.verdict", "own").alias("verdict")))
