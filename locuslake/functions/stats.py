"""Expressions on association statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Genome-wide significance on the minus log10 scale: p = 5e-8.
GENOME_WIDE_MLOGP = 7.30103

# Median of the 1-degree-of-freedom chi-square distribution; the genomic inflation factor
# divides the observed median by it.
CHI2_1DF_MEDIAN = 0.4549364


def pval_from_mlogp(mlogp: Column) -> Column:
    """``10 ** -mlogp``; null for null, 0.0 once it underflows (from about 324)."""
    return F.pow(F.lit(10.0), -mlogp)


def starts_with_rs(snp: Column) -> Column:
    """True when the identifier begins with ``rs`` (case-sensitive, no trimming); null for null."""
    return snp.startswith("rs")


# Wichura (1988), Algorithm AS 241 (PPND16): coefficients of the rational approximations to the
# normal quantile, highest power first. Central region |p - 0.5| <= 0.425:
AS241_CENTRAL_NUM = (2.5090809287301226727e+3, 3.3430575583588128105e+4, 6.7265770927008700853e+4,
                     4.5921953931549871457e+4, 1.3731693765509461125e+4, 1.9715909503065514427e+3,
                     1.3314166789178437745e+2, 3.3871328727963666080e+0)
AS241_CENTRAL_DEN = (5.2264952788528545610e+3, 2.8729085735721942674e+4, 3.9307895800092710610e+4,
                     2.1213794301586595867e+4, 5.3941960214247511077e+3, 6.8718700749205790830e+2,
                     4.2313330701600911252e+1, 1.0)
# Intermediate tail, r = sqrt(-log(min(p, 1 - p))) <= 5:
AS241_NEAR_NUM = (7.74545014278341407640e-4, 2.27238449892691845833e-2, 2.41780725177450611770e-1,
                  1.27045825245236838258e+0, 3.64784832476320460504e+0, 5.76949722146069140550e+0,
                  4.63033784615654529590e+0, 1.42343711074968357734e+0)
AS241_NEAR_DEN = (1.05075007164441684324e-9, 5.47593808499534494600e-4, 1.51986665636164571966e-2,
                  1.48103976427480074590e-1, 6.89767334985100004550e-1, 1.67638483018380384940e+0,
                  2.05319162663775882187e+0, 1.0)
# Far tail, r > 5:
AS241_FAR_NUM = (2.01033439929228813265e-7, 2.71155556874348757815e-5, 1.24266094738807843860e-3,
                 2.65321895265761230930e-2, 2.96560571828504891230e-1, 1.78482653991729133580e+0,
                 5.46378491116411436990e+0, 6.65790464350110377720e+0)
AS241_FAR_DEN = (2.04426310338993978564e-15, 1.42151175831644588870e-7, 1.84631831751005468180e-5,
                 7.86869131145613259100e-4, 1.48753612908506148525e-2, 1.36929880922735805310e-1,
                 5.99832206555887937690e-1, 1.0)


def _horner(coefficients, r: Column) -> Column:
    acc = F.lit(coefficients[0])
    for c in coefficients[1:]:
        acc = acc * r + F.lit(c)
    return acc


def with_normal_quantile(df: DataFrame, p: str, out: str) -> DataFrame:
    """Add ``out``, the standard normal quantile of column ``p`` in (0, 1) (Wichura's AS 241).

    The shared terms are separate columns, so each is computed once per row in the JVM.
    """
    q, rc, rt = f"_{out}_q", f"_{out}_rc", f"_{out}_rt"
    staged = (
        df.withColumn(q, F.col(p) - F.lit(0.5))
        .withColumn(rc, F.lit(0.180625) - F.col(q) * F.col(q))
        .withColumn(rt, F.sqrt(-F.log(F.when(F.col(q) <= 0, F.col(p)).otherwise(F.lit(1.0) - F.col(p)))))
    )
    central = F.col(q) * _horner(AS241_CENTRAL_NUM, F.col(rc)) / _horner(AS241_CENTRAL_DEN, F.col(rc))
    near = _horner(AS241_NEAR_NUM, F.col(rt) - 1.6) / _horner(AS241_NEAR_DEN, F.col(rt) - 1.6)
    far = _horner(AS241_FAR_NUM, F.col(rt) - 5.0) / _horner(AS241_FAR_DEN, F.col(rt) - 5.0)
    tail = F.when(F.col(rt) <= 5.0, near).otherwise(far)
    value = F.when(F.abs(F.col(q)) <= 0.425, central).otherwise(F.when(F.col(q) < 0, -tail).otherwise(tail))
    return staged.withColumn(out, value).drop(q, rc, rt)


def with_chi2_1df_isf(df: DataFrame, p: str, out: str) -> DataFrame:
    """Add ``out``, the chi-square value (1 degree of freedom) whose upper tail probability is ``p``.

    ``x = z ** 2`` with ``z`` the normal quantile of ``p / 2`` (the lower tail keeps tiny p-values
    precise); ``p = 0`` gives infinity and ``p = 1`` gives 0.
    """
    half, z = f"_{out}_half", f"_{out}_z"
    df = with_normal_quantile(df.withColumn(half, F.col(p) / 2.0), half, z)
    value = F.when(F.col(p) <= 0, F.lit(float("inf"))).when(F.col(p) >= 1, F.lit(0.0)).otherwise(F.col(z) * F.col(z))
    return df.withColumn(out, value).drop(half, z)
