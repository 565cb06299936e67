"""Duplicate search against a comparison of all pairs, on names made up for the tests."""

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from carebeam.operators.patient_search import search_duplicates
from helpers import make, ts


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def all_pairs(people, min_score):
    out = set()
    for i, (born, first, last) in enumerate(people):
        for j, (born2, first2, last2) in enumerate(people[:i]):
            if born == born2:
                a, b = (f"{f.strip(' ').lower()} {l.strip(' ').lower()}" for f, l in ((first, last), (first2, last2)))
                score = 1 - Decimal(distance(a, b)) / max(len(a), len(b))
                if score >= Decimal(str(min_score)):
                    out.add((j, i, score.quantize(Decimal("0.0001"), ROUND_HALF_UP)))
    return out


def changed(pick, name, edits):
    for _ in range(edits):
        i, sign = pick.randrange(len(name) + 1), pick.choice("aeionst-é")
        name = pick.choice([name[:i] + sign + name[i:], name[:i] + name[i + 1:], name[:i] + sign + name[i + 1:]])
    return name


@pytest.mark.parametrize("min_score", [0.85, 0.6, 1.0])
def test_equals_comparing_all_pairs_on_a_crowded_birth_date(spark, min_score):
    pick = random.Random(int(min_score * 100))
    crowded, people = ts("1970-01-01T00:00:00").date(), []
    lasts = ["O'Neil", "Nguyen", "Müller-Lüdenscheidt-Hohenfels-Ostermann zu Breitenbach", "Li", "Satō", "Anderson", "Andersen"]
    for i in range(260):
        first, last = pick.choice(["Anna", "Ann", "Jo", "Maximilian", "Øystein"]), pick.choice(lasts)
        born = crowded if i % 3 == 0 else ts(f"19{60 + i % 5}-05-05T00:00:00").date()
        people.append((born, " " * (i % 2) + changed(pick, first, pick.randrange(2)).upper(), changed(pick, last, pick.randrange(len(last) // 5 + 2)) + " "))
    rows = [{"Id": i, "DateOfBirth": b, "FirstName": f, "LastName": l} for i, (b, f, l) in enumerate(people)]
    gone = [{**rows[0], "Id": 999, "DeletedAt": ts("2025-01-01T00:00:00")}]
    found = [tuple(r) for r in search_duplicates(make(spark, "patients", rows + gone), min_score).collect()]
    assert len(found) == len(set(found)) and set(found) == all_pairs(people, min_score)


def test_no_patients(spark):
    assert search_duplicates(make(spark, "patients", [])).count() == 0
    with pytest.raises(ValueError):
        search_duplicates(make(spark, "patients", []), 0)
