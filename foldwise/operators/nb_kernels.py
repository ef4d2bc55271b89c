"""Negative-binomial model kernels, vectorised over many features of one cohort.

These run inside Spark tasks on Arrow batches (``mapInPandas``): each batch holds whole
features (one packed row per cohort and feature), so every fit is local to its feature and
results never depend on how rows were batched. Conventions follow the published method
(Love, Huber & Anders 2014):

* ``Var(K) = mu + alpha mu^2``, ``mu_ij = s_j exp(x_j beta_i)``;
* gene-wise dispersion maximises the Cox-Reid adjusted profile likelihood in log(alpha);
* coefficients are fitted by iteratively reweighted least squares with a small ridge and
  reported on the log2 scale; features it leaves unsettled go on with damped Newton steps.
"""

from __future__ import annotations

import math

import numpy as np

from ..functions.numeric import f_quantile, lgamma

MIN_DISP = 1e-8
MIN_MU = 0.5
LN2 = math.log(2.0)
RIDGE_LOG2 = 1e-6
LARGE_BETA = 30.0
FIT_STATUS = ("reweighting", "newton", "not_converged")


def design_from_levels(level_idx: np.ndarray, n_levels: int) -> np.ndarray:
    """Intercept plus one indicator per non-baseline level (levels numbered from 1)."""
    m = len(level_idx)
    x = np.zeros((m, n_levels))
    x[:, 0] = 1.0
    for k in range(2, n_levels + 1):
        x[level_idx == k, k - 1] = 1.0
    return x


def trimmed_mean(x: np.ndarray, trim: float, axis: int = -1) -> np.ndarray:
    """R's ``mean(x, trim=)``: drop floor(n*trim) values from each end of the sorted values."""
    x = np.sort(x, axis=axis)
    n = x.shape[axis]
    lo = int(math.floor(n * trim))
    if trim >= 0.5:
        return np.median(x, axis=axis)
    return np.take(x, range(lo, n - lo), axis=axis).mean(axis=axis)


def group_mean_mu(y: np.ndarray, s: np.ndarray, level_idx: np.ndarray, n_levels: int) -> np.ndarray:
    """Fitted means of a one-factor design: the level's mean normalised count times s_j."""
    norm = y / s
    mu = np.empty_like(norm)
    for k in range(1, n_levels + 1):
        sel = level_idx == k
        if sel.any():
            mu[:, sel] = norm[:, sel].mean(axis=1, keepdims=True) * s[sel]
    return mu


def adjusted_profile_ll(log_alpha, y, mu, x, prior_mean=None, prior_var=None):
    """Cox-Reid adjusted profile log-likelihood (plus a log-normal prior when given)."""
    alpha = np.exp(log_alpha)[:, None]
    r = 1.0 / alpha
    ll = (lgamma(y + r) - lgamma(r) - y * np.log(mu + r) - r * np.log1p(alpha * mu)).sum(axis=1)
    w = mu / (1.0 + alpha * mu)
    xtwx = np.einsum("jk,nj,jl->nkl", x, w, x)
    sign, logdet = np.linalg.slogdet(xtwx)
    out = ll - 0.5 * logdet
    if prior_mean is not None:
        out = out - (log_alpha - prior_mean) ** 2 / (2.0 * prior_var)
    return out


def maximise_log_alpha(y, mu, x, lo, hi, prior_mean=None, prior_var=None):
    """Maximise over log(alpha) in [lo, hi]: coarse grid, fine grid, golden-section polish."""
    n = y.shape[0]

    def f(la):
        return adjusted_profile_ll(la, y, mu, x, prior_mean, prior_var)

    grid = np.linspace(lo, hi, 25)
    vals = np.stack([f(np.full(n, g)) for g in grid], axis=1)
    best = np.argmax(vals, axis=1)
    step = grid[1] - grid[0]
    centre = grid[best]
    fine = np.linspace(-1.0, 1.0, 21)
    fvals = np.stack([f(np.clip(centre + d * step, lo, hi)) for d in fine], axis=1)
    fb = np.argmax(fvals, axis=1)
    centre = np.clip(centre + fine[fb] * step, lo, hi)
    a = np.clip(centre - step / 10.0, lo, hi)
    b = np.clip(centre + step / 10.0, lo, hi)
    g = (math.sqrt(5.0) - 1.0) / 2.0
    c = b - g * (b - a)
    d = a + g * (b - a)
    fc, fd = f(c), f(d)
    for _ in range(30):
        left = fc > fd
        b = np.where(left, d, b)
        a = np.where(left, a, c)
        new = np.where(left, b - g * (b - a), a + g * (b - a))
        f_new = f(new)
        c, d, fc, fd = (np.where(left, new, d), np.where(left, c, new),
                        np.where(left, f_new, fd), np.where(left, fc, f_new))
    cand = np.stack([centre, (a + b) / 2.0], axis=1)
    cvals = np.stack([f(cand[:, 0]), f(cand[:, 1])], axis=1)
    pick = np.argmax(cvals, axis=1)
    return cand[np.arange(n), pick], cvals[np.arange(n), pick]


def moments_dispersion(y, s):
    norm = y / s
    mean = norm.mean(axis=1)
    var = norm.var(axis=1, ddof=1) if y.shape[1] > 1 else np.zeros(y.shape[0])
    with np.errstate(divide="ignore", invalid="ignore"):
        mde = (var - mean * np.mean(1.0 / s)) / mean**2
    return mean, var, mde


def rough_dispersion(y, s, level_idx, n_levels, p):
    norm = y / s
    m = y.shape[1]
    mu = np.maximum(group_mean_mu(norm, np.ones_like(s), level_idx, n_levels), 1.0)
    est = (((norm - mu) ** 2 - mu) / mu**2).sum(axis=1) / (m - p)
    return np.maximum(est, 0.0)


def gene_dispersion(y, s, level_idx, n_levels):
    """Gene-wise dispersion estimates; features that are all zero give NaN.

    When there are no residual degrees of freedom (m == p) the estimate uses the intercept-only
    design. The last value returned is the number of terms of the design used.
    """
    n, m = y.shape
    max_disp = max(10.0, float(m))
    out = np.full(n, np.nan)
    init = np.full(n, np.nan)
    all_zero = y.sum(axis=1) == 0
    mean, var, mde = moments_dispersion(y, s)
    p = n_levels
    if m <= p:
        level_idx = np.ones(m, dtype=int)
        n_levels = 1
        p = 1
    if m <= p:
        return out, init, all_zero, mean, var, p
    x = design_from_levels(level_idx, n_levels)
    nz = ~all_zero
    if nz.any():
        yy = y[nz].astype(float)
        rde = rough_dispersion(yy, s, level_idx, n_levels, p)
        a0 = np.minimum(rde, mde[nz])
        a0 = np.where(np.isfinite(a0), a0, MIN_DISP)
        a0 = np.clip(a0, MIN_DISP, max_disp)
        mu = np.maximum(group_mean_mu(yy, s, level_idx, n_levels), MIN_MU)
        la, best = maximise_log_alpha(yy, mu, x, math.log(MIN_DISP / 10.0), math.log(max_disp))
        ll0 = adjusted_profile_ll(np.log(a0), yy, mu, x)
        est = np.minimum(np.exp(la), max_disp)
        no_gain = best < ll0 + np.abs(ll0) / 1e6
        est = np.where(no_gain, a0, est)
        out[nz] = np.clip(est, MIN_DISP, max_disp)
        init[nz] = a0
    return out, init, all_zero, mean, var, p


def map_dispersion(y, s, level_idx, n_levels, gene_est, trend, prior_var, var_log_disp):
    """Posterior-mode dispersion under a log-normal prior centred on the trend.

    Gene-wise estimates more than two prior standard deviations above the trend (on the log
    scale) are kept unshrunk and flagged as dispersion outliers.
    """
    n, m = y.shape
    max_disp = max(10.0, float(m))
    final = np.full(n, np.nan)
    mapd = np.full(n, np.nan)
    outlier = np.zeros(n, dtype=bool)
    p = n_levels if m > n_levels else 1
    lev = level_idx if m > n_levels else np.ones(m, dtype=int)
    x = design_from_levels(lev, p)
    ok = np.isfinite(gene_est)
    if ok.any() and np.isfinite(trend) and np.isfinite(prior_var):
        yy = y[ok].astype(float)
        mu = np.maximum(group_mean_mu(yy, s, lev, p), MIN_MU)
        la, _ = maximise_log_alpha(
            yy, mu, x, math.log(MIN_DISP / 10.0), math.log(max_disp), math.log(trend), prior_var
        )
        est = np.clip(np.exp(la), MIN_DISP, max_disp)
        ge = gene_est[ok]
        out_flag = np.log(ge) > math.log(trend) + 2.0 * math.sqrt(max(var_log_disp, 0.0))
        mapd[ok] = est
        final[ok] = np.clip(np.where(out_flag, ge, est), MIN_DISP, max_disp)
        outlier[ok] = out_flag
    return mapd, final, outlier


def penalised_ll(beta, y, s, x, alpha, lam):
    """Log-likelihood of log(mu/s) = x beta less the ridge, without terms free of beta."""
    eta = beta @ x.T
    log_mu = np.log(s) + eta
    spread = np.logaddexp(0.0, np.log(alpha)[:, None] + log_mu)  # log(1 + alpha mu), safe for any mu
    return (y * log_mu - (y + 1.0 / alpha[:, None]) * spread).sum(axis=1) - 0.5 * (lam * beta**2).sum(axis=1)


def newton_fit(y, s, x, alpha, lam, steps=200, tol=1e-10):
    """Maximum of :func:`penalised_ll` by Newton steps, halved until they gain.

    The function is concave, so this settles wherever reweighting swings or runs away. Returns
    ``beta (n,p)`` and whether the possible gain fell below ``tol`` of the likelihood.
    """
    n, p = y.shape[0], x.shape[1]
    beta = np.zeros((n, p))
    beta[:, 0] = np.log((y / s).mean(axis=1) + 0.1)
    value = penalised_ll(beta, y, s, x, alpha, lam)
    settled = np.zeros(n, dtype=bool)
    for _ in range(steps):
        idx = np.where(~settled)[0]
        if idx.size == 0:
            break
        yy, a, b = y[idx], alpha[idx, None], beta[idx]
        mu = s * np.exp(np.clip(b @ x.T, -500, 500))
        gradient = ((yy - mu) / (1.0 + a * mu)) @ x - lam * b
        w = mu * (1.0 + a * yy) / (1.0 + a * mu) ** 2
        step = np.linalg.solve(np.einsum("jk,nj,jl->nkl", x, w, x) + np.diag(lam), gradient[..., None])[..., 0]
        gain = (gradient * step).sum(axis=1)
        size = np.ones(idx.size)
        for _half in range(40):
            new = penalised_ll(b + size[:, None] * step, yy, s, x, alpha[idx], lam)
            short = ~(new >= value[idx] + 1e-4 * size * gain)
            if not short.any():
                break
            size[short] /= 2.0
        better = new > value[idx]
        beta[idx[better]] += size[better, None] * step[better]
        value[idx[better]] = new[better]
        settled[idx] = gain <= tol * (np.abs(value[idx]) + 0.1)
    return beta, settled


def fit_glm(y, s, x, alpha, lam=None, maxit=100, tol=1e-8):
    """Fit of log(mu/s) = x beta with fixed dispersions; natural-log coefficients.

    Returns ``beta (n,p)``, ``cov (n,p,p)`` (sandwich with the ridge), ``hat (n,m)``,
    ``mu (n,m)``, ``status (n,)`` (an index into ``FIT_STATUS``) and ``iterations (n,)``.
    """
    n, m = y.shape
    p = x.shape[1]
    if lam is None:
        lam = np.full(p, RIDGE_LOG2 / LN2**2)
    ridge = np.diag(lam)
    y = y.astype(float)
    z0 = np.log(y / s + 0.1)
    beta = np.linalg.lstsq(x, z0.T, rcond=None)[0].T
    mu = np.maximum(s * np.exp(beta @ x.T), MIN_MU)
    dev_old = np.zeros(n)
    active = np.ones(n, dtype=bool)
    status = np.full(n, 2)
    iters = np.zeros(n, dtype=int)
    a = alpha[:, None]
    for t in range(maxit):
        idx = np.where(active)[0]
        if idx.size == 0:
            break
        iters[idx] += 1
        mu_a = mu[idx]
        w = mu_a / (1.0 + a[idx] * mu_a)
        z = np.log(mu_a / s) + (y[idx] - mu_a) / mu_a
        xtwx = np.einsum("jk,nj,jl->nkl", x, w, x) + ridge
        xtwz = np.einsum("jk,nj->nk", x, w * z)
        b_new = np.linalg.solve(xtwx, xtwz[..., None])[..., 0]
        blown = (np.abs(b_new) > LARGE_BETA * LN2 * 10).any(axis=1)
        beta[idx] = b_new
        mu_new = np.maximum(s * np.exp(np.clip(b_new @ x.T, -700, 700)), MIN_MU)
        mu[idx] = mu_new
        r = 1.0 / a[idx]
        ll = (lgamma(y[idx] + r) - lgamma(r) - lgamma(y[idx] + 1.0)
              + r * np.log(r / (r + mu_new)) + y[idx] * np.log(mu_new / (r + mu_new))).sum(axis=1)
        dev = -2.0 * ll
        conv = np.abs(dev - dev_old[idx]) / (np.abs(dev) + 0.1)
        done = (t > 0) & (conv < tol)
        stop = done | blown | ~np.isfinite(conv)
        status[idx[done & ~blown]] = 0
        dev_old[idx] = dev
        active[idx[stop]] = False
    rest = np.where(status == 2)[0]
    if rest.size:
        beta[rest], settled = newton_fit(y[rest], s, x, alpha[rest], lam)
        status[rest[settled]] = 1
        mu[rest] = np.maximum(s * np.exp(np.clip(beta[rest] @ x.T, -700, 700)), MIN_MU)
    w = mu / (1.0 + a * mu)
    xtwx0 = np.einsum("jk,nj,jl->nkl", x, w, x)
    inv = np.linalg.inv(xtwx0 + ridge)
    cov = inv @ xtwx0 @ inv
    # Leverages: diag of W^1/2 X (X'WX + ridge)^-1 X' W^1/2
    hat = np.einsum("nj,jk,nkl,jl->nj", w, x, inv, x)
    return beta, cov, hat, mu, status, iters


def cell_replicates(level_idx: np.ndarray) -> np.ndarray:
    """Number of samples sharing each sample's level."""
    _, inv, counts = np.unique(level_idx, return_inverse=True, return_counts=True)
    return counts[inv]


def robust_dispersion(y, s, level_idx):
    """Method-of-moments dispersion from trimmed variances, floored at 0.04 (for Cook's distance)."""
    norm = y / s
    reps = cell_replicates(level_idx)
    if (reps >= 3).any():
        levels = [lv for lv in np.unique(level_idx) if (level_idx == lv).sum() >= 3]
        variances = []
        for lv in levels:
            sub = norm[:, level_idx == lv]
            k = sub.shape[1]
            trim = 1 / 3 if k <= 3.5 else (1 / 4 if k <= 23.5 else 1 / 8)
            scale = 2.04 if k <= 3.5 else (1.86 if k <= 23.5 else 1.51)
            centre = trimmed_mean(sub, trim, axis=1)[:, None]
            variances.append(scale * trimmed_mean((sub - centre) ** 2, trim, axis=1))
        v = np.max(np.stack(variances, axis=1), axis=1)
    else:
        centre = trimmed_mean(norm, 1 / 8, axis=1)[:, None]
        v = 1.51 * trimmed_mean((norm - centre) ** 2, 1 / 8, axis=1)
    mean = norm.mean(axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        alpha = (v - mean) / mean**2
    return np.maximum(np.nan_to_num(alpha, nan=0.04), 0.04)


def cooks_distance(y, s, level_idx, mu, hat, p):
    alpha = robust_dispersion(y, s, level_idx)[:, None]
    v = mu + alpha * mu**2
    with np.errstate(divide="ignore", invalid="ignore"):
        cooks = ((y - mu) ** 2 / v) / p * hat / (1.0 - hat) ** 2
    return cooks


OUTLIER_ACTIONS = ("none", "kept", "p_value_removed", "replaced")


def fit_cohort(y, s, level_idx, n_levels, final_disp, gene_est, trend, prior_var, var_log_disp,
               min_reps_flag=3, min_reps_replace=7, cooks_q=0.99):
    """GLM fit, Cook's distances and outlier handling for the features of one cohort.

    Features with a large Cook's distance in a level with at least ``min_reps_flag``
    replicates get ``cooks_outlier``; counts in levels with at least ``min_reps_replace``
    replicates are replaced by the trimmed mean scaled by s_j and the feature is refitted, and the
    counts that were not replaced are judged by the new fit. ``cooks`` and ``action`` hold the
    distance of every count and what it led to (an index into ``OUTLIER_ACTIONS``). A level's only
    count fits perfectly, so it is never an outlier.
    """
    n, m = y.shape
    p = n_levels
    x = design_from_levels(level_idx, n_levels)
    res = {
        "beta": np.full((n, p), np.nan), "cov": np.full((n, p, p), np.nan),
        "status": np.full(n, 2), "iterations": np.zeros(n, dtype=int),
        "max_cooks": np.full(n, np.nan), "cooks_outlier": np.zeros(n, dtype=bool),
        "replaced": np.zeros(n, dtype=bool), "final_disp": final_disp.copy(),
        "cooks": np.full((n, m), np.nan), "action": np.zeros((n, m), dtype=int),
    }
    ok = np.isfinite(final_disp) & (y.sum(axis=1) > 0)
    if not ok.any():
        return res
    yy = y[ok].astype(float)
    beta, cov, hat, mu, conv, iters = fit_glm(yy, s, x, final_disp[ok])
    cutoff = f_quantile(cooks_q, p, m - p) if m > p else float("inf")
    reps = cell_replicates(level_idx)
    cooks = cooks_distance(yy, s, level_idx, mu, hat, p)
    use = reps >= min_reps_flag
    max_cooks = np.where(use.any(), np.nanmax(np.where(use, cooks, -np.inf), axis=1), np.nan)
    max_cooks = np.where(np.isneginf(max_cooks), np.nan, max_cooks)
    replace_cells = (reps >= min_reps_replace) & np.ones(m, dtype=bool)
    to_replace = (cooks > cutoff) & replace_cells[None, :]
    rows = np.where(to_replace.any(axis=1))[0]
    replaced = np.zeros(yy.shape[0], dtype=bool)
    if rows.size:
        norm = yy[rows] / s
        tm = trimmed_mean(norm, 0.2, axis=1)[:, None]
        new_y = np.where(to_replace[rows], np.round(tm * s), yy[rows])
        ge, _, _, _, _, _ = gene_dispersion(new_y, s, level_idx, n_levels)
        _, fd, _ = map_dispersion(new_y, s, level_idx, n_levels, ge, trend, prior_var, var_log_disp)
        fd = np.where(np.isfinite(fd), fd, final_disp[ok][rows])
        b2, c2, hat2, mu2, cv2, it2 = fit_glm(new_y, s, x, fd)
        cooks[rows] = np.where(to_replace[rows], cooks[rows], cooks_distance(new_y, s, level_idx, mu2, hat2, p))
        beta[rows], cov[rows], conv[rows], iters[rows] = b2, c2, cv2, it2
        fdisp = res["final_disp"][ok]
        fdisp[rows] = fd
        res["final_disp"][ok] = fdisp
        replaced[rows] = True
    action = np.where(to_replace, 3, np.where(np.nan_to_num(cooks, nan=-1.0) > cutoff, np.where(use, 2, reps > 1), 0))
    res["beta"][ok] = beta / LN2
    res["cov"][ok] = cov / LN2**2
    res["status"][ok] = conv
    res["iterations"][ok] = iters
    res["max_cooks"][ok] = max_cooks
    res["cooks_outlier"][ok] = (action == 2).any(axis=1)
    res["cooks"][ok] = cooks
    res["action"][ok] = action
    res["replaced"][ok] = replaced
    return res


def rlog_fit(y, s, disp_fit, beta_prior_var):
    """Regularised log: ridge fit with one coefficient per sample and an unpenalised intercept.

    The normal equations are a diagonal plus one intercept row and column, solved in O(m) per
    feature by eliminating the intercept. Returns log2 values ``(n, m)``, 0 for all-zero features, and
    each feature's status, an index into ``FIT_STATUS``.
    """
    n, m = y.shape
    out, found = np.zeros((n, m)), np.zeros(n, dtype=int)
    nz = y.sum(axis=1) > 0
    if not nz.any():
        return out, found
    yy = y[nz].astype(float)
    lam0 = RIDGE_LOG2 / LN2**2
    lam = (1.0 / beta_prior_var) / LN2**2
    base = (yy / s).mean(axis=1)
    b0 = np.log(base)
    b = np.log(yy / s + 0.5) - np.log(base + 0.5)[:, None]
    a = disp_fit
    dev_old = np.zeros(yy.shape[0])
    active = np.ones(yy.shape[0], dtype=bool)
    status = np.full(yy.shape[0], 2)
    for t in range(100):
        idx = np.where(active)[0]
        if idx.size == 0:
            break
        eta = b0[idx, None] + b[idx]
        mu = np.maximum(s * np.exp(eta), MIN_MU)
        w = mu / (1.0 + a * mu)
        z = np.log(mu / s) + (yy[idx] - mu) / mu
        d = w + lam
        wz = w * z
        top = (w * z).sum(axis=1) - (w * wz / d).sum(axis=1)
        den = (w.sum(axis=1) + lam0) - (w * w / d).sum(axis=1)
        nb0 = top / den
        nb = (wz - w * nb0[:, None]) / d
        b0[idx], b[idx] = nb0, nb
        mu = np.maximum(s * np.exp(nb0[:, None] + nb), MIN_MU)
        r = 1.0 / a
        ll = (lgamma(yy[idx] + r) - lgamma(r) - lgamma(yy[idx] + 1.0)
              + r * np.log(r / (r + mu)) + yy[idx] * np.log(mu / (r + mu))).sum(axis=1)
        dev = -2.0 * ll
        conv = np.abs(dev - dev_old[idx]) / (np.abs(dev) + 0.1)
        done = (t > 0) & (conv < 1e-8)
        status[idx[done]] = 0
        dev_old[idx] = dev
        active[idx[done | ~np.isfinite(conv)]] = False
    rest = np.where(status == 2)[0]
    if rest.size:
        x = np.column_stack([np.ones(m), np.eye(m)])
        beta, settled = newton_fit(yy[rest], s, x, np.full(rest.size, a), np.append(lam0, np.full(m, lam)))
        b0[rest], b[rest] = beta[:, 0], beta[:, 1:]
        status[rest[settled]] = 1
    out[nz], found[nz] = (b0[:, None] + b) / LN2, status
    return out, found


def ridge_refit(y, s, level_idx, n_levels, disp, prior_var_log2):
    """Fit with a zero-centred normal prior on the non-intercept log2 coefficients."""
    x = design_from_levels(level_idx, n_levels)
    lam = np.concatenate([[RIDGE_LOG2], 1.0 / np.asarray(prior_var_log2, dtype=float)]) / LN2**2
    beta, cov, _, _, conv, iters = fit_glm(y, s, x, disp, lam=lam)
    return beta / LN2, cov / LN2**2, conv
