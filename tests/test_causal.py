"""Causal analyses against a plain version in exact terms, on the odd tables and on rows made up for the tests."""

from __future__ import annotations

import math
from collections import defaultdict
from decimal import MAX_EMAX, MIN_EMIN, Decimal, getcontext

import pytest

from locuslake.operators import causal
from locuslake.operators.clumping import distance_clumping
from locuslake.plans.lake_reports import lake_current_view_table

getcontext().prec, getcontext().Emax, getcontext().Emin = 60, MAX_EMAX, MIN_EMIN
VIEW = ("provider string, dataset string, SNP string, chr int, pos bigint, effect_allele string, other_allele string, "
        "beta double, se double, mlogp double")


def finite(x):
    return x is not None and math.isfinite(x)


def with_alleles(r):
    return finite(r.beta) and None not in (r.effect_allele, r.other_allele) and r.effect_allele != r.other_allele


def evidence(beta, se, variance):
    beta, se, variance = Decimal(beta), Decimal(se), Decimal(str(variance))
    r = variance / (variance + se * se)
    return (1 - r).sqrt() * (r * beta * beta / (2 * se * se)).exp()


def region(rows, lead_chr, lead_pos):
    held = defaultdict(set)
    for r in rows:
        if r.chr == lead_chr and r.pos is not None and abs(r.pos - lead_pos) <= 500_000 and r.SNP is not None \
                and finite(r.beta) and finite(r.se) and r.se > 0:
            held[r.SNP].add((r.beta, r.se))
    return {snp: next(iter(values)) for snp, values in held.items() if len(values) == 1}


def plain_effects(rows, leads):
    out = defaultdict(list)
    diseases = defaultdict(list)
    for r in rows:
        if r.provider == "finngen" and with_alleles(r) and finite(r.se) and r.se > 0:
            diseases[r.SNP].append(r)
    for lead in leads:
        if lead.provider == "finngen" or lead.SNP is None:
            continue
        own = {(r.effect_allele, r.other_allele, r.beta) for r in rows if with_alleles(r) and
               all(getattr(r, k) == getattr(lead, k) for k in ("provider", "dataset", "SNP", "chr", "pos", "mlogp"))}
        if len(own) != 1:
            continue
        effect_allele, other_allele, bx = next(iter(own))
        seen = defaultdict(set)
        for r in diseases[lead.SNP]:
            if (r.effect_allele, r.other_allele) == (effect_allele, other_allele):
                seen[r.dataset].add((r.beta, r.se))
            elif (r.other_allele, r.effect_allele) == (effect_allele, other_allele):
                seen[r.dataset].add((-r.beta, r.se))
        for disease, values in seen.items():
            if bx != 0 and len(values) == 1:
                out[lead.provider, lead.dataset, disease].append((bx, *next(iter(values))))
    result = {}
    for key, found in out.items():
        xx = sum((bx / sy) ** 2 for bx, _, sy in found)
        effect = sum(bx * by / sy**2 for bx, by, sy in found) / xx
        p = math.erfc(abs(effect * math.sqrt(xx)) / math.sqrt(2))
        result[key] = (len(found), effect, 1 / math.sqrt(xx), 0.0 if p < 1e-300 else p)
    return result


def plain_colocalisation(rows, leads):
    rows, result = [r for r in rows if with_alleles(r)], {}
    sets = defaultdict(list)
    for r in rows:
        sets[r.provider, r.dataset].append(r)
    for lead in leads:
        if lead.provider == "finngen":
            continue
        protein = region(sets[lead.provider, lead.dataset], lead.chr, lead.pos)
        for (provider, disease), found in sets.items():
            other = region(found, lead.chr, lead.pos) if provider == "finngen" else {}
            both = protein.keys() & other.keys()
            if both:
                p = {s: evidence(*protein[s], 0.0225) for s in both}
                d = {s: evidence(*other[s], 0.04) for s in both}
                b = sum(p[s] * d[s] for s in both)
                p, d = sum(p.values()), sum(d.values())
                distinct, shared = Decimal("1e-8") * (p * d - b), Decimal("1e-5") * b
                whole = 1 + Decimal("1e-4") * (p + d) + distinct + shared
                result[lead.provider, lead.dataset, lead.chr, lead.pos, disease] = (
                    len(both), *[float(w / whole) if w / whole >= Decimal("1e-8") else 0.0 for w in (distinct, shared)])
    return result


def plain_credible_sets(rows, leads):
    result = {}
    for lead in leads:
        own = [r for r in rows if (r.provider, r.dataset) == (lead.provider, lead.dataset)]
        found = {s: evidence(*v, 0.04 if lead.provider == "finngen" else 0.0225) for s, v in region(own, lead.chr, lead.pos).items()}
        whole = sum(found.values())
        for snp, value in found.items():
            if sum(v for v in found.values() if v > value) < Decimal("0.95") * whole:
                result[lead.provider, lead.dataset, lead.chr, lead.pos, snp] = (len(found), float(value / whole))
    return result


CASES = [(causal.protein_disease_effects, plain_effects, 3), (causal.protein_disease_colocalisation, plain_colocalisation, 5),
         (causal.fine_map_leads, plain_credible_sets, 5)]


def agree(view, function, plain, n_keys):
    leads = distance_clumping(view)
    expected = plain(view.collect(), leads.collect())
    rows = function(view, leads).collect()
    got = {tuple(r)[:n_keys]: tuple(r)[n_keys:] for r in rows}
    assert len(rows) == len(got) and got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == pytest.approx(values, rel=1e-7, abs=1e-15), key
    return got


@pytest.mark.parametrize("function,plain,n_keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables_match_the_plain_version(spark, odd_dir, function, plain, n_keys):
    agree(lake_current_view_table(spark, odd_dir), function, plain, n_keys)


def made_up(swap=False, repeat=1):
    """Two proteins and two diseases with swapped alleles, huge effects, ties and an ambiguous variant."""
    rows = []
    for i in range(12):
        a, b = ("A", "G") if i % 2 else ("T", "C")
        rows += [("decode", "P1", f"rs{i}", 1, 1000 * i, a, b, 0.1 * (i - 5), 0.02, 9.0 + i % 3),
                 ("ukb", "P2", f"rs{i}", 2, 400_000 * i, a, b, 5000.0 if i == 3 else 0.3, 0.01, 8.0),
                 ("finngen", "D1", f"rs{i}", 1, 1000 * i, *((b, a, -0.2) if swap else (a, b, 0.2)), 0.05, 1.0),
                 ("finngen", "D2", f"rs{i}", 2, 400_000 * i, b, a, 4000.0 if i == 3 else 0.1, 0.02, 8.0)]
    rows += [("finngen", "D1", "rs7", 1, 7000, "A", "G", 0.9, 0.05, 1.0), ("finngen", "D1", None, 1, 7000, "A", "G", 0.9, 0.0, 1.0),
             ("decode", "P1", "rs99", 1, 500, None, "G", math.nan, None, None)]
    return rows * repeat


@pytest.mark.parametrize("function,plain,n_keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_huge_effects_stay_finite_and_repeats_change_nothing(spark, function, plain, n_keys):
    once = agree(spark.createDataFrame(made_up(), VIEW), function, plain, n_keys)
    assert once
    view = spark.createDataFrame(made_up(repeat=2), VIEW)
    again = {tuple(r)[:n_keys]: tuple(r)[n_keys:] for r in function(view, distance_clumping(view)).collect()}
    assert again.keys() == once.keys() and all(again[k] == pytest.approx(once[k]) for k in once)


def test_swapped_alleles_give_the_same_effect(spark):
    found = []
    for swap in (False, True):
        view = spark.createDataFrame(made_up(swap), VIEW)
        found.append({(r.protein, r.disease): r.effect for r in causal.protein_disease_effects(view, distance_clumping(view)).collect()})
    assert found[0] and found[0] == pytest.approx(found[1])


def test_no_rows_give_no_results(spark):
    view = spark.createDataFrame([], VIEW)
    assert all(not function(view, distance_clumping(view)).collect() for function, _, _ in CASES)
