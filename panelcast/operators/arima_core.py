"""Numerical core of the ARIMA jobs: the exact likelihood of a series, its maximum, and its predictions.

Runs inside Spark tasks on a batch of series at once. Every routine is vectorised over the batch, so the cost of
the Python loop over time steps is shared by all series in it.

Model. With z the d-th difference of x,
``z_t - mu = sum_i phi_i (z_{t-i} - mu) + e_t + sum_j theta_j e_{t-j}``,
e Gaussian white noise of variance sigma2.

Likelihood. Exact Gaussian likelihood of z, with mu and sigma2 concentrated out.
Fits maximise it with its analytic gradient, in time proportional to the length of a
series (see :class:`Likelihood`). For predictions the exact autocovariances of the
ARMA process feed a Levinson-Durbin recursion, which yields the exact one-step
predictions and their variances.

Constraints. Stationarity and invertibility are enforced by optimising
unconstrained values mapped through tanh to partial autocorrelations, then to
polynomial coefficients (Jones 1980; Monahan 1984).

Series with the same order are fitted side by side.

The likelihood of a model with both AR and MA terms can have several maxima, so
such fits begin at several points and the best result counts.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np

# A prediction's weights count as settled once their changes stay below this.
SETTLED = 1e-13
# A fit with several MA terms begins at chosen points and at the best TRIED of SPREAD others.
SPREAD, TRIED = 40, 3
# With one MA term, its starting values, and how often the AR terms beside it are worked out.
MA_GRID, ROUNDS = (-0.97, -0.85, -0.6, -0.3, 0.0, 0.3, 0.6, 0.85, 0.97), 3
# By the number of MA terms: how many starts are followed, for how many steps, and how many of them go on.
STAGES = ((1, 200),), ((6, 6), (2, 200)), ((20, 15), (3, 200))
# Starting partial autocorrelations stay inside of this.
LARGEST_START = 0.9995
# Series with gaps whose covariance matrices are held at a time.
DENSE = 256
# Numbers in an array while a likelihood is evaluated; more rows are worked on one part after another.
CELLS = 60_000
# Up to so many rows with an MA term, all steps of a series are worked out at once.
FEW = 48


# --------------------------------------------------------------------------- maps

def partial_models(r: np.ndarray) -> list[np.ndarray]:
    """Partial autocorrelations (m, B) in (-1, 1) to the AR coefficients of the stationary models with 0, 1, ... m terms."""
    models = [r[:0]]
    for k in range(len(r)):
        models.append(np.concatenate([models[k] - r[k] * models[k][::-1], r[k : k + 1]]))
    return models


def partial_slope(r: np.ndarray, models: list[np.ndarray], slopes: list[np.ndarray]) -> np.ndarray:
    """Gradient by partial autocorrelations, given the one by the coefficients of each of :func:`partial_models`."""
    found = np.zeros(r.shape)
    carried = slopes[-1]
    for k in range(len(r) - 1, -1, -1):
        found[k] = carried[k] - (carried[:k] * models[k][::-1]).sum(axis=0)
        carried = slopes[k] + carried[:k] - r[k] * carried[:k][::-1]
    return found


# ------------------------------------------------------------------ covariances

def _solved(a: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solutions of a batch of linear systems; NaN where a matrix is singular."""
    try:
        return np.linalg.solve(a, c[..., None])[..., 0]
    except np.linalg.LinAlgError:
        if len(a) == 1:
            return np.full(c.shape, np.nan)
        return np.concatenate([_solved(a[i : i + 1], c[i : i + 1]) for i in range(len(a))])


def arma_acov(phi: np.ndarray, theta: np.ndarray, lags: int) -> np.ndarray:
    """Autocovariances at lags 0..lags of unit-variance ARMA processes, batched.

    Solves the first p + 1 Yule-Walker-type equations exactly, then recurses.
    """
    b, p = phi.shape
    q = theta.shape[1]
    # MA(infinity) weights psi_0..psi_q.
    psi = np.zeros((b, q + 1))
    psi[:, 0] = 1.0
    for j in range(1, q + 1):
        s = theta[:, j - 1].copy()
        for i in range(1, min(j, p) + 1):
            s = s + phi[:, i - 1] * psi[:, j - i]
        psi[:, j] = s
    th = np.concatenate([np.ones((b, 1)), theta], axis=1)
    width = max(p, q) + 1
    c = np.zeros((b, width))
    for k in range(q + 1):
        c[:, k] = np.sum(th[:, k:] * psi[:, : q + 1 - k], axis=1)
    gamma = np.zeros((b, lags + 1 + width))
    if p > 0:
        a = np.zeros((b, p + 1, p + 1))
        idx = np.arange(p + 1)
        a[:, idx, idx] = 1.0
        for k in range(p + 1):
            for i in range(1, p + 1):
                a[:, k, abs(k - i)] -= phi[:, i - 1]
        gamma[:, : p + 1] = _solved(a, c[:, : p + 1])
        for k in range(p + 1, lags + 1):
            g = np.einsum("bi,bi->b", phi, gamma[:, k - p : k][:, ::-1])
            if k <= q:
                g = g + c[:, k]
            gamma[:, k] = g
    else:
        gamma[:, : q + 1] = c[:, : q + 1]
    return gamma[:, : lags + 1]


# ------------------------------------------------------------------- likelihood

def forecast_variance(later: np.ndarray, var: np.ndarray, d: int) -> np.ndarray:
    """Relative variance of the errors of steps 1..h, for one series.

    ``later[k, i]`` weighs the value i + 1 steps back in the prediction of step k + 1,
    ``var`` has the variances of the steps' own shocks. With ``d`` > 0 errors add up
    over the steps, as differences do.
    """
    # How much of each shock is in the error of each step.
    shares = np.eye(len(var))
    for step in range(1, len(var)):
        shares[step] += later[step, :step] @ shares[:step][::-1]
    for _ in range(d):
        shares = np.cumsum(shares, axis=0)
    return (shares * shares) @ var


def innovations(gamma: np.ndarray, z: np.ndarray, n: np.ndarray, horizon: int = 0):
    """Levinson-Durbin pass over centred series.

    gamma (B, >= N + horizon) autocovariances; z (B, N) centred values, left
    aligned, series b holding n[b] values. Returns (pred, var, later); pred and var have
    shape (B, N + horizon): for t < n[b] the exact one-step prediction of z_t given
    z_0..z_{t-1} and its relative variance; for n[b] <= t < n[b] + horizon the
    exact multi-step forecast from the end of the series, and the variance that a
    one-step prediction would have. ``later`` (B, horizon, horizon) has the weights
    that these one-step predictions give to the values before them, the last first.
    """
    b, width = z.shape
    total = width + horizon
    zf = np.zeros((b, total))
    zf[:, :width] = z
    phi = np.zeros((b, total))
    pred = np.zeros((b, total))
    var = np.zeros((b, total))
    v = gamma[:, 0].copy()
    var[:, 0] = v
    later = np.zeros((b, horizon, horizon))
    last = n + horizon
    steps = int(last.max()) if len(n) else 0
    quiet = 0
    for t in range(1, steps):
        prev = phi[:, : t - 1]
        num = gamma[:, t] - np.einsum("bi,bi->b", prev, gamma[:, t - 1 : 0 : -1]) if t > 1 else gamma[:, 1].copy()
        kappa = num / v
        if t > 1:
            phi[:, : t - 1] = prev - kappa[:, None] * prev[:, ::-1]
        phi[:, t - 1] = kappa
        v = v * (1.0 - kappa * kappa)
        p_t = np.einsum("bi,bi->b", phi[:, :t], zf[:, t - 1 :: -1])
        pred[:, t] = p_t
        var[:, t] = v
        future = (t >= n) & (t < last)
        if future.any():
            zf[future, t] = p_t[future]
            weights = phi[future, : min(t, horizon)]
            later[future, t - n[future], : weights.shape[1]] = weights
        # Once the weights no longer change, one filter serves the rest of a long series.
        quiet = quiet + 1 if t > 50 and not np.any(np.abs(kappa) > SETTLED) else 0
        if quiet == 20 and t < n.min() - 1:
            lags = max(1, int(np.max(np.nonzero(np.any(np.abs(phi[:, :t]) > SETTLED, axis=0))[0], initial=0)) + 1)
            past = np.lib.stride_tricks.sliding_window_view(zf[:, t + 1 - lags : steps - 1], lags, axis=1)
            pred[:, t + 1 : steps] = np.einsum("btl,bl->bt", past, phi[:, :lags][:, ::-1])
            var[:, t + 1 : steps] = v[:, None]
            later[:, :, : min(t, horizon)] = phi[:, None, : min(t, horizon)]
            for h in range(int(n.min()), steps):
                ahead = (h >= n) & (h < last)
                pred[:, h] = np.einsum("bi,bi->b", phi[:, :lags], zf[:, h - lags : h][:, ::-1])
                zf[ahead, h] = pred[ahead, h]
            break
    return pred, var, later


def _factors(covariance: np.ndarray) -> np.ndarray:
    """Cholesky factors of a batch of matrices; NaN where one isn't positive definite."""
    try:
        return np.linalg.cholesky(covariance)
    except np.linalg.LinAlgError:
        if len(covariance) == 1:
            return np.full(covariance.shape, np.nan)
        half = len(covariance) // 2
        return np.concatenate([_factors(covariance[:half]), _factors(covariance[half:])])


def loglik_with_gaps(gamma: np.ndarray, z: np.ndarray, n: np.ndarray):
    """As :func:`concentrated_loglik`, for series in which NaN stands for values that aren't known."""
    width = z.shape[1]
    lags = np.abs(np.subtract.outer(np.arange(width), np.arange(width)))
    lls, sigmas = [], []
    for start in range(0, len(z), DENSE):
        part = slice(start, start + DENSE)
        known = (np.arange(width) < n[part, None]) & ~np.isnan(z[part])
        # What isn't known becomes a value of its own, zero, that tells nothing.
        root = _factors(np.where(known[:, :, None] & known[:, None, :], gamma[part][:, lags], np.eye(width)))
        values, e = np.where(known, z[part], 0.0), np.zeros(known.shape)
        for t in range(width):
            e[:, t] = (values[:, t] - np.einsum("bi,bi->b", root[:, t, :t], e[:, :t])) / root[:, t, t]
        count = known.sum(axis=1)
        with np.errstate(divide="ignore", invalid="ignore"):
            sigma2 = (e * e).sum(axis=1) / count
            logdet = 2 * np.log(np.einsum("bii->bi", root)).sum(axis=1)
            ll = -0.5 * count * (np.log(2.0 * np.pi * sigma2) + 1.0) - 0.5 * logdet
        lls.append(np.where(np.isfinite(ll), ll, -np.inf))
        sigmas.append(sigma2)
    return np.concatenate(lls), np.concatenate(sigmas)


def concentrated_loglik(gamma: np.ndarray, z: np.ndarray, n: np.ndarray):
    """Exact log-likelihood with sigma2 concentrated out, and the sigma2 estimate."""
    if np.isnan(z).any():
        return loglik_with_gaps(gamma, z, n)
    pred, var, _ = innovations(gamma, z, n)
    b, width = z.shape
    t = np.arange(width)[None, :]
    live = t < n[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        e = z - pred[:, :width]
        vv = var[:, :width]
        s = np.where(live, e * e / np.where(live, vv, 1.0), 0.0).sum(axis=1)
        logdet = np.where(live, np.log(np.where(live, vv, 1.0)), 0.0).sum(axis=1)
        sigma2 = s / n
        ll = -0.5 * n * (np.log(2.0 * np.pi * sigma2) + 1.0) - 0.5 * logdet
    bad = ~np.isfinite(ll) | np.any(live & ~(vv > 0), axis=1)
    ll = np.where(bad, -np.inf, ll)
    return ll, sigma2


def without_ma(theta: np.ndarray, x: np.ndarray) -> np.ndarray:
    """y with ``y_t = x_t - sum_j theta_j y_{t-j}``, for theta (q, B) and x (T, C, B); x may be overwritten."""
    q = len(theta)
    if q == 0:
        return x
    if x.shape[2] * q > FEW:
        term = np.empty(x.shape[1:])
        for t in range(1, len(x)):
            for j in range(min(q, t)):
                x[t] -= np.multiply(theta[j], x[t - j - 1], out=term)
        return x
    # With few rows most time would go into single steps: each round here doubles how far back a value counts.
    state = np.zeros((len(x), q, *x.shape[1:]))
    state[:, 0] = x
    step = np.zeros((q, q, x.shape[2]))
    step[0] = -theta
    step[np.arange(1, q), np.arange(q - 1)] = 1.0
    back = 1
    while back < len(x):
        state[back:] += np.einsum("ijb,tjcb->ticb", step, state[:-back])
        step = np.einsum("ijb,jkb->ikb", step, step)
        back *= 2
    return state[:, 0]


class Likelihood:
    """The likelihood of ARMA(p, q) models for a batch of series, with its slope.

    ``series`` are centred and scaled; NaN stands for a value that isn't known. With u the
    autoregressive process behind a series, ``z_t - mu = u_t + sum_j theta_j u_{t-j}``. Each u
    follows from the values before it once the first q, which lie before the series, are known;
    whitened by the AR terms, u gives independent shocks. These are linear in the first q u, in
    values that aren't known and in mu. The first two are integrated out, which leaves the exact
    likelihood; mu has its best value in closed form. One evaluation takes a pass
    over the series forwards and, for the slope, one backwards.
    """

    def __init__(self, series: list[np.ndarray], p: int, q: int, with_mean: bool):
        self.p, self.q, self.with_mean = p, q, with_mean
        size = np.array([len(x) for x in series])
        z = np.full((size.max(), len(series)), np.nan)
        for b, x in enumerate(series):
            z[: len(x), b] = x
        live = np.arange(len(z))[:, None] < size
        gap = live & np.isnan(z)
        self.live, self.full = live.astype(float), live.all()
        self.n = size - gap.sum(axis=0)
        self.z = np.where(np.isnan(z), 0.0, z)
        # Gap number k of each series; series with fewer gaps have no such value.
        self.gaps = gap.sum(axis=0).max()
        self.place = np.where(gap, np.cumsum(gap, axis=0) - 1, -1)
        self.spare = np.arange(self.gaps)[:, None] >= gap.sum(axis=0)

    def __call__(self, x: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For raw parameters x (B, p + q) of the series ``owner``: the negative log-likelihood per known
        value, its gradient, mu and sigma2."""
        size = self._rows()
        parts = [self._part(x[i : i + size], owner[i : i + size]) for i in range(0, len(x), size)]
        return tuple(map(np.concatenate, zip(*parts)))

    def _part(self, x, owner):
        with np.errstate(all="ignore"):
            f, slope, mu, sigma2 = self._evaluated(x.T, owner)
        bad = ~np.isfinite(f) | ~np.isfinite(slope).all(axis=0)
        return np.where(bad, np.inf, f), np.where(bad, 0.0, slope).T, mu, sigma2

    def ar_terms(self, x: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The negative log-likelihood as above, and ``x`` with AR terms by Burg's method from the autoregressive process behind
        each series, as far as ``x`` tells it."""
        size, found = self._rows(), []
        for i in range(0, len(x), size):
            part = slice(i, i + size)
            with np.errstate(all="ignore"):
                f, u = self._evaluated(x[part].T, owner[part], False)
                live = np.concatenate([np.ones((self.q, u.shape[1])), self.live[:, owner[part]]])
                r = np.clip(burg(u * live, live, self.p), -LARGEST_START, LARGEST_START)
            better = np.concatenate([np.arctanh(r).T, x[part, self.p :]], axis=1)
            found.append((np.where(np.isfinite(f), f, np.inf), np.where(np.isfinite(better), better, x[part])))
        return tuple(map(np.concatenate, zip(*found)))

    def _rows(self) -> int:
        return max(16, CELLS // ((len(self.z) + self.q) * (self.q + self.gaps + self.with_mean + 1)))

    def _evaluated(self, x, owner, with_slope=True):
        p, q, gaps, n = self.p, self.q, self.gaps, self.n[owner]
        r = np.tanh(x)
        ar, theta = partial_models(r[:p]), -partial_models(r[p:])[q]
        # Variance of u given the 0, 1, ... p - 1 values before it.
        variance = 1.0 / np.cumprod((1.0 - r[:p] ** 2)[::-1], axis=0)[::-1]
        narrow = 1.0 / np.sqrt(variance)
        steps, free = len(self.z) + q, q + gaps
        # u as a sum over columns: the first q u, unknown values, mu and the known values.
        u = np.zeros((steps, free + self.with_mean + 1, len(owner)))
        u[np.arange(q), np.arange(q)] = 1.0
        for k in range(gaps):
            u[q:, q + k] = self.place[:, owner] == k
        if self.with_mean:
            u[q:, free] = 1.0
        u[q:, -1] = self.z[:, owner]
        for s in range(1, q):
            u[s, :s] = theta[:s][::-1]  # what leaves the first q as they are
        u = without_ma(theta, u)
        w = u.copy()
        for i in range(p):
            w[p:] -= ar[p][i] * u[p - i - 1 : steps - i - 1]
        for s in range(p):
            for i in range(s):
                w[s] -= ar[s][i] * u[s - i - 1]
            w[s] *= narrow[s]
        if not self.full:
            w[q:] *= self.live[:, None, owner]
        # Least squares of the last column on the others, one after the other.
        gram = np.empty((w.shape[1], *w.shape[1:]))
        for i in range(len(gram)):
            for j in range(i + 1):
                gram[i, j] = gram[j, i] = np.einsum("tb,tb->b", w[:, i], w[:, j])
        for k in range(gaps):
            gram[q + k, q + k] += self.spare[k, owner]
        logdet = np.log(variance).sum(axis=0)
        inverse = None
        for k in range(len(gram)):
            if k == free:
                inverse = gram[:free, :free].copy()
            if k == len(gram) - 1:
                break
            pivot, column = gram[k, k].copy(), gram[:, k].copy()
            if k < free:
                logdet += np.log(pivot)
            row = gram[k] / pivot
            gram -= column[:, None] * row
            gram[:, k], gram[k] = -column / pivot, row
            gram[k, k] = 1.0 / pivot
        weights = gram[:-1, -1]
        # First the shocks and u at the best values, then what the free columns add.
        for values in (u, w):
            for k, weight in enumerate(weights):
                values[:, -1] -= weight * values[:, k]
        keep = [*range(free), -1]
        if self.with_mean:
            u, w = u[:, keep], w[:, keep]
        total = np.einsum("tb,tb->b", w[:, -1], w[:, -1])
        f = 0.5 * (np.log(2.0 * np.pi * total / n) + 1.0) + 0.5 * logdet / n
        if not with_slope:
            return f, u[:, -1]
        mu = weights[free] if self.with_mean else np.zeros(len(owner))

        # Backwards: how f changes with each shock, then with each u, then with the terms.
        by_shock = np.empty_like(w)
        by_shock[:, -1] = w[:, -1] / total
        for k in range(free):
            by_shock[:, k] = sum(w[:, i] * (inverse[i, k] / n) for i in range(free))
        by_ar = [np.zeros((s, len(owner))) for s in range(p + 1)]
        for i in range(p):
            by_ar[p][i] = -np.einsum("tcb,tcb->b", by_shock[p:], u[p - i - 1 : steps - i - 1])
        by_log_variance = np.zeros((p, len(owner)))
        for s in range(p):
            by_log_variance[s] = 0.5 / n - 0.5 * (by_shock[s] * w[s]).sum(axis=0)
            for i in range(s):
                by_ar[s][i] = -narrow[s] * (by_shock[s] * u[s - i - 1]).sum(axis=0)
        by_theta = np.zeros((q, len(owner)))
        if q:
            by_u = by_shock.copy()
            by_u[:p] *= narrow[:, None]
            for i in range(p):
                by_u[p - i - 1 : steps - i - 1] -= ar[p][i] * by_shock[p:]
            for s in range(p):
                for i in range(s):
                    by_u[s - i - 1] -= ar[s][i] * narrow[s] * by_shock[s]
            by_u = without_ma(theta, by_u[q:][::-1])[::-1]
            for j in range(q):
                by_theta[j] = -np.einsum("tcb,tcb->b", by_u, u[q - j - 1 : steps - j - 1])
        slope = np.concatenate([partial_slope(r[:p], ar, by_ar), partial_slope(r[p:], partial_models(r[p:]), [0.0] * q + [-by_theta])])
        slope *= 1.0 - r * r
        # log variance s falls with log(1 - r^2) of all later terms.
        slope[:p] += 2.0 * r[:p] * np.cumsum(by_log_variance, axis=0)
        return f, slope, mu, total / n


# -------------------------------------------------------------------- optimiser

def minimise(params, likelihood, owner, max_iter=200, ftol=1e-10, gtol=1e-6, max_step=1.5, curvature=None):
    """Batched BFGS with backtracking line search. Returns (params, f, converged, curvature).

    Row b of ``params`` belongs to the series ``owner[b]`` of ``likelihood``. Rows go on
    independently: each round tries one point for every row, whether it begins a step or still
    shortens one, so none waits for another's line search. After a failed
    line search the search goes on along the gradient; a row that has gained nothing by the
    next failure ends there, and has not converged if the gradient isn't near zero.
    """
    x = params.copy()
    b, k = x.shape
    f, g, *_ = likelihood(x, owner)
    if k == 0:
        return x, f, np.isfinite(f), np.zeros((b, 0, 0))
    h = np.tile(np.eye(k), (b, 1, 1)) if curvature is None else curvature.copy()
    small = np.max(np.abs(g), axis=1) < gtol
    converged = small & np.isfinite(f)
    done = small | ~np.isfinite(f)
    lowest = f.copy()  # f at the start or the last failure
    d, slope, alpha = np.zeros((b, k)), np.zeros(b), np.zeros(b)
    steps, tries = np.zeros(b, np.int64), np.zeros(b, np.int64)
    while True:
        done |= (tries == 0) & (steps == max_iter)
        act = np.flatnonzero(~done)
        if len(act) == 0:
            break
        new = act[tries[act] == 0]
        if len(new):
            towards = -np.einsum("bij,bj->bi", h[new], g[new])
            reset = ~(np.einsum("bi,bi->b", towards, g[new]) < 0)
            towards[reset] = -g[new[reset]]
            h[new[reset]] = np.eye(k)
            d[new] = towards * np.minimum(1.0, max_step / np.maximum(np.max(np.abs(towards), axis=1), 1e-300))[:, None]
            slope[new] = np.einsum("bi,bi->b", d[new], g[new])
            alpha[new] = 1.0
        # A fall below the rounding of f can't be seen.
        seen = (tries[act] < 30) & (-alpha[act] * slope[act] > 1e-15)
        idx = act[seen]
        trial = x[idx] + alpha[idx, None] * d[idx]
        ft, gt = likelihood(trial, owner[idx])[:2] if len(idx) else (f[idx], g[idx])
        fall = alpha[idx] * slope[idx]
        ok = np.isfinite(ft) & (ft <= f[idx] + 1e-4 * fall)
        # On a slope, a step that changes nothing leads nowhere.
        idle = ok & (ft == f[idx]) & (np.max(np.abs(gt), axis=1) >= 1e-3)
        failed = np.concatenate([act[~seen], idx[idle]])
        # The next try is where a parabola through what is known is lowest.
        late, fall, above = idx[~ok], fall[~ok], ft[~ok]
        ok &= ~idle
        with np.errstate(all="ignore"):
            shorter = -0.5 * fall / (above - f[late] - fall)
        alpha[late] *= np.clip(np.where(np.isfinite(shorter), shorter, 0.1), 0.1, 0.5)
        tries[late] += 1

        moved, gnew = idx[ok], gt[ok]
        s, y = trial[ok] - x[moved], gnew - g[moved]
        sy = np.einsum("bi,bi->b", s, y)
        upd = sy > 1e-12
        if upd.any():
            rho = 1.0 / sy[upd, None, None]
            su, yu = s[upd], y[upd]
            left = np.eye(k) - rho * su[:, :, None] * yu[:, None, :]
            h[moved[upd]] = left @ h[moved[upd]] @ left.transpose(0, 2, 1) + rho * su[:, :, None] * su[:, None, :]
        gmax = np.max(np.abs(gnew), axis=1)
        still = (np.abs(f[moved] - ft[ok]) < ftol * np.maximum(1.0, np.abs(ft[ok]))) & (gmax < 1e-3)
        x[moved], f[moved], g[moved] = trial[ok], ft[ok], gnew
        converged[moved] = done[moved] = (gmax < gtol) | still
        done[failed] = stuck = lowest[failed] - f[failed] < ftol * np.maximum(1.0, np.abs(f[failed]))
        converged[failed] = stuck & (np.max(np.abs(g[failed]), axis=1) < 1e-3)
        h[failed], lowest[failed] = np.eye(k), f[failed]
        ended = np.concatenate([moved, failed])
        tries[ended] = 0
        steps[ended] += 1
    return x, f, converged & np.isfinite(f), h


# ---------------------------------------------------------------------- fitting

def difference(x: np.ndarray, d: int) -> np.ndarray:
    for _ in range(d):
        x = np.diff(x)
    return x


def n_params(p: int, q: int, with_mean: bool) -> int:
    """Parameters counted by the information criteria: phi, theta, mu if estimated, sigma2."""
    return p + q + int(with_mean) + 1


def _start(zs: np.ndarray, p: int) -> np.ndarray:
    """Starting partial autocorrelations: the sample PACF, shrunk inside (-1, 1)."""
    if p == 0 or len(zs) < 3:
        return np.zeros(p)
    zc = zs - zs.mean()
    den = float(np.dot(zc, zc))
    if den <= 0:
        return np.zeros(p)
    r = np.array([np.dot(zc[k:], zc[: len(zc) - k]) / den for k in range(p + 1)])
    out = np.zeros(p)
    a = np.zeros(0)
    for k in range(1, p + 1):
        num = r[k] - (np.dot(a, r[k - 1 : 0 : -1]) if k > 1 else 0.0)
        dd = 1.0 - (np.dot(a, r[1:k]) if k > 1 else 0.0)
        kk = num / dd if dd != 0 else 0.0
        kk = float(np.clip(kk, -0.95, 0.95))
        a = np.append(a - kk * a[::-1], kk) if k > 1 else np.array([kk])
        out[k - 1] = kk
    return out


def bridged(z: np.ndarray) -> np.ndarray:
    """``z`` with straight lines across its gaps."""
    known = ~np.isnan(z)
    return z if known.all() else np.interp(np.arange(len(z)), np.flatnonzero(known), z[known])


def burg(u: np.ndarray, live: np.ndarray, p: int) -> np.ndarray:
    """Partial autocorrelations (p, B) of series (T, B) with mean zero, by Burg's method; always those of a stationary model."""
    found = np.zeros((p, u.shape[1]))
    ahead, back = u, u
    for k in range(p):
        ahead, back, live = ahead[1:], back[:-1], live[1:]
        back = back * live
        power = np.einsum("tb,tb->b", ahead, ahead) + np.einsum("tb,tb->b", back, back)
        r = found[k] = 2.0 * np.einsum("tb,tb->b", ahead, back) / np.where(power > 0, power, 1.0)
        ahead, back = ahead - r * back, back - r * ahead
    return found


def _starts(zs: np.ndarray, p: int, q: int) -> list[np.ndarray]:
    """Partial autocorrelations, AR then MA, at which a fit may begin.

    With one MA term at most, it takes each value of a grid, beside one or two AR roots close to one. With
    more, there are points with MA terms of both signs, with an AR root close to one, and more
    spread over all admissible models.
    """
    if q < 2:
        roots = [[0.97, *[0.0] * (p - 1)][:p], *[[0.999, -0.98, *[0.0] * (p - 2)]] * (p > 1)]
        return [np.array([*r, *[m] * q], float) for r in roots for m in (MA_GRID if q else [0.0])]
    ar = np.concatenate([_start(zs, p), np.zeros(q)])
    ma = np.eye(1, p + q, p)[0]
    starts = [ar, ar + 0.6 * ma, ar - 0.6 * ma]
    if p:
        unit = 0.97 * np.eye(1, p + q)[0]
        starts += [unit + 0.5 * ma, unit - 0.5 * ma, -0.7 * unit - 0.7 * ma, 0.5 * unit + 0.9 * ma]
        if p > 1:
            second = np.eye(1, p + q, 1)[0]
            starts += [0.9 * unit - 0.8 * second, unit + 0.6 * second - 0.8 * ma]
            # Two roots close to one, of which the MA term takes back a part.
            double = 1.025 * unit - 0.985 * second + 0.95 * ma
            starts += [double, double + (0.3 * np.eye(1, p + q, 2)[0] if p > 2 else -0.3 * ma)]
            # Pairs of complex roots that almost cancel out.
            last = np.eye(1, p + q, p + 1)[0]
            starts += [a * (unit + ma) - 0.95 * second - 0.9 * last for a in (-0.8, 0.0, 0.8)]
    return [*starts, *np.random.default_rng(1).uniform(-0.97, 0.97, (SPREAD, p + q))]


class Fit:
    """Result of one ARMA fit on a differenced series, in original units."""

    __slots__ = ("status", "mean", "ar", "ma", "sigma2", "loglik", "aic", "params", "scale", "centre")

    def __init__(self, status, mean=None, ar=None, ma=None, sigma2=None, loglik=None, aic=None):
        self.status = status
        self.mean, self.ar, self.ma, self.sigma2, self.loglik, self.aic = mean, ar, ma, sigma2, loglik, aic


def _best(owner: np.ndarray, reached: np.ndarray, count: int) -> np.ndarray:
    """Where the ``count`` points of each owner with the lowest objective are, in order."""
    order = np.lexsort((reached, owner))
    place = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
    return order[place < count]


def _with_ar_terms(likelihood: Likelihood, x: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``x`` with AR terms that suit its MA term, worked out from the series again and again, and the likelihood there."""
    best, f = x, np.full(len(x), np.inf)
    for _ in range(ROUNDS + 1 if likelihood.p else 1):
        reached, following = likelihood.ar_terms(x, owner)
        best, f = np.where((reached < f)[:, None], x, best), np.minimum(reached, f)
        x = following
    return best, f


def _estimates(zs: list[np.ndarray], p: int, q: int, with_mean: bool, max_iter: int):
    """Where the likelihood of each series is highest: mu, AR and MA terms, and whether the search converged."""
    b = len(zs)
    likelihood = Likelihood(zs, p, q, with_mean)
    starts = np.array([_starts(bridged(z), p, q) for z in zs])
    x, owner = np.arctanh(starts).reshape(b * starts.shape[1], p + q), np.repeat(np.arange(b), starts.shape[1])
    if q > 1:
        # The likelihood is too rugged here to tell the AR terms from the MA terms.
        f = likelihood(x, owner)[0]
        more = np.tile(np.arange(starts.shape[1]) >= starts.shape[1] - SPREAD, b)
        kept = np.concatenate([np.flatnonzero(~more), np.flatnonzero(more)[_best(owner[more], f[more], TRIED)]])
        x, owner, f = x[kept], owner[kept], f[kept]
    else:
        x, f = _with_ar_terms(likelihood, x, owner)
    h = None
    for count, steps in STAGES[min(q, 2)]:
        kept = _best(owner, f, count)
        # Those that came to the same height are most likely on the same hill.
        twin = np.append(False, (np.diff(owner[kept]) == 0) & (np.abs(np.diff(f[kept])) < 1e-6))
        kept = kept[~twin]
        x, f, converged, h = minimise(x[kept], likelihood, owner[kept], max_iter=min(steps, max_iter), curvature=None if h is None else h[kept])
        owner = owner[kept]
    final = np.lexsort((f, owner))
    final = final[np.searchsorted(owner[final], np.arange(b))]
    x = x[final]
    mu = likelihood(x, np.arange(b))[2]
    r = np.tanh(x.T)
    return mu, partial_models(r[:p])[p].T, -partial_models(r[p:])[q].T, converged[final]


def fit_many(series: list[np.ndarray], orders: list[tuple[int, int, int, bool]], max_iter: int = 200) -> list[Fit]:
    """Fit ARIMA(p, d, q) (with or without mean) to each series, those with one order side by side.

    ``series[i]`` holds the undifferenced values, ``orders[i]`` its order. With d = 0,
    values may be NaN: the likelihood is then that of the others, each in its place.
    Status is 'too_short' when n - d <= k, 'not_converged' when the optimiser
    fails, else 'ok'.
    """
    out: list[Fit] = [Fit("not_converged") for _ in series]
    groups = defaultdict(list)
    for i, (x, (p, d, q, wm)) in enumerate(zip(series, orders)):
        z = difference(np.asarray(x, float), d)
        k = n_params(p, q, wm)
        known = z[~np.isnan(z)]
        if len(known) <= k or len(known) < 2:
            out[i] = Fit("too_short")
            continue
        if wm:
            centre, scale = float(known.mean()), float(known.std())
        else:
            centre, scale = 0.0, float(np.sqrt(np.mean(known * known)))
        if scale > 0 and np.isfinite(scale):
            # Like lengths and numbers of gaps share a batch, where every row has room for the most.
            room = max(len(z), 127).bit_length(), (len(z) - len(known)).bit_length()
            groups[p, q, bool(wm), room].append((i, (z - centre) / scale, centre, scale))
    for (p, q, wm, _), rows in groups.items():
        zs = [row[1] for row in rows]
        mu, phi, theta, converged = _estimates(zs, p, q, wm, max_iter)
        n = np.array(list(map(len, zs)))
        z = np.zeros((len(zs), n.max()))
        for j, row in enumerate(zs):
            z[j, : n[j]] = row - mu[j]
        ll, sigma2 = concentrated_loglik(arma_acov(phi, theta, z.shape[1]), z, n)
        for j, (i, row, centre, scale) in enumerate(rows):
            if not converged[j] or not np.isfinite(ll[j]):
                continue
            loglik = float(ll[j] - np.count_nonzero(~np.isnan(row)) * math.log(scale))
            out[i] = Fit(
                "ok",
                mean=float(centre + scale * mu[j]) if wm else 0.0,
                ar=phi[j].tolist(),
                ma=theta[j].tolist(),
                sigma2=float(sigma2[j] * scale * scale),
                loglik=loglik,
                aic=-2.0 * loglik + 2.0 * n_params(p, q, wm),
            )
    return out


def max_inverse_root(coefs: list[float], ar: bool) -> float:
    """Largest modulus among the inverse roots of the AR (or MA) polynomial."""
    if not coefs:
        return 0.0
    poly = [1.0] + [(-c if ar else c) for c in coefs]
    roots = np.roots(poly)
    return float(np.max(np.abs(roots))) if len(roots) else 0.0


# ------------------------------------------------------------------- prediction

def predict_many(series, models, horizons):
    """In-sample one-step predictions and forecasts for many fitted series at once.

    series[i]: undifferenced values; models[i]: (p, d, q, mean, ar, ma, sigma2);
    horizons[i]: steps to forecast past the end. Returns per series (pred, var) over
    its values and then the horizon, NaN for the first d. Variances are the filter's:
    they count on the values that there are, not on an endless past.
    """
    zs = [difference(np.asarray(x, float), model[1]) for x, model in zip(series, models)]
    b, width, hmax = len(series), max(1, *map(len, zs)), max(horizons)
    phi, theta = (np.zeros((b, max(len(model[k]) for model in models))) for k in (4, 5))
    z = np.zeros((b, width))
    n = np.array(list(map(len, zs)), np.int64)
    mu = np.array([model[3] or 0.0 for model in models])
    for i, (zi, (_, _, _, _, ar, ma, _)) in enumerate(zip(zs, models)):
        phi[i, : len(ar)], theta[i, : len(ma)], z[i, : len(zi)] = ar, ma, zi - mu[i]
    pred, var, later = innovations(arma_acov(phi, theta, width + hmax), z, n, hmax)
    out = []
    for i, (x, zi, (_, d, _, _, _, _, sigma2), h) in enumerate(zip(series, zs, models, horizons)):
        x, end = np.asarray(x, float), len(zi)
        forecast = pred[i, end : end + h] + mu[i]
        for level in range(d - 1, -1, -1):
            forecast = difference(x, level)[-1] + np.cumsum(forecast)
        # x_t = z_t + (x_t - z_t), where x_t - z_t depends only on earlier x.
        known = pred[i, :end] + mu[i] + (x[d:] - zi)
        ahead = forecast_variance(later[i, :h, :h], var[i, end : end + h], d)
        first = np.full(d, np.nan)
        out.append((np.concatenate([first, known, forecast]), sigma2 * np.concatenate([first, var[i, :end], ahead])))
    return out


def expected_values(x: np.ndarray, mean: float, ar: list[float], ma: list[float], sigma2: float) -> tuple[np.ndarray, np.ndarray]:
    """Expected values of a series at all its places, given those that aren't NaN, and their variances."""
    x = np.asarray(x, float)
    gamma = sigma2 * arma_acov(np.array([ar], float).reshape(1, -1), np.array([ma], float).reshape(1, -1), len(x))[0]
    covariance = gamma[np.abs(np.subtract.outer(np.arange(len(x)), np.arange(len(x))))]
    gap = np.isnan(x)
    between = covariance[np.ix_(~gap, gap)]
    weights = np.linalg.solve(covariance[np.ix_(~gap, ~gap)], between)
    found, variance = x.copy(), np.zeros(len(x))
    found[gap] = mean + (x[~gap] - mean) @ weights
    variance[gap] = np.maximum(np.diag(covariance)[gap] - (weights * between).sum(axis=0), 0.0)
    return found, variance


# ------------------------------------------------------------ standard errors

def opg_std_errors(series: list[np.ndarray], orders: list[tuple[int, int, int, bool]], fits: list[Fit]) -> list[list[float] | None]:
    """Standard errors of each 'ok' fit from the outer product of per-observation score vectors; None for other fits.

    Order of terms: const (if estimated), ar.L1..ar.Lp, ma.L1..ma.Lq, sigma2.
    Scores are central differences of the per-observation log-likelihood. Fits of one order are worked on side by side.
    """
    found: list[list[float] | None] = [None] * len(fits)
    groups = defaultdict(list)
    for i, (x, (p, d, q, with_mean), fit) in enumerate(zip(series, orders, fits)):
        if fit.status == "ok":
            z = difference(np.asarray(x, float), d)
            centre, scale = (z.mean(), z.std()) if with_mean else (0.0, np.sqrt(np.mean(z * z)))
            if scale > 0:
                terms = [*[(fit.mean - centre) / scale] * bool(with_mean), *fit.ar, *fit.ma, fit.sigma2 / scale**2]
                # Like lengths share a batch, where every row has room for the longest.
                groups[p, q, bool(with_mean), max(len(z), 127).bit_length()].append((i, (z - centre) / scale, terms, scale))
    for (p, q, with_mean, room), rows in groups.items():
        size = max(1, CELLS >> room + 3)
        for start in range(0, len(rows), size):
            part = rows[start : start + size]
            scores = _scores([row[1] for row in part], np.array([row[2] for row in part], float), p, q, with_mean)
            for (i, _, _, scale), own in zip(part, scores):
                units = np.array([scale] * with_mean + [1.0] * (p + q) + [scale * scale])
                try:
                    covariance = np.linalg.inv(own.T @ own) if np.isfinite(own).all() else None
                except np.linalg.LinAlgError:
                    covariance = None
                if covariance is not None:
                    found[i] = (np.sqrt(np.clip(np.diag(covariance), 0.0, None)) * units).tolist()
    return found


def _scores(zs: list[np.ndarray], terms: np.ndarray, p: int, q: int, with_mean: bool) -> np.ndarray:
    """How the log-likelihood of each value changes with each term (B, T, K); zero past the end of a series."""
    b, k = terms.shape
    n = np.array(list(map(len, zs)))
    z = np.zeros((b, n.max()))
    for i, row in enumerate(zs):
        z[i, : len(row)] = row
    step = 1e-5 * np.maximum(1.0, np.abs(terms))
    moved = terms[:, None, None] + np.array([1.0, -1.0])[:, None] * (step[:, None] * np.eye(k))[:, :, None]
    moved = moved.reshape(-1, k)
    z, live = np.repeat(z, 2 * k, axis=0), np.arange(n.max()) < n[:, None]
    first = int(with_mean)
    if with_mean:
        z = z - moved[:, :1]
    gamma = arma_acov(moved[:, first : first + p], moved[:, first + p : first + p + q], z.shape[1])
    pred, var, _ = innovations(gamma, z, np.repeat(n, 2 * k))
    with np.errstate(all="ignore"):
        var = var * moved[:, -1:]
        each = (-0.5 * (np.log(2 * np.pi * var) + (z - pred) ** 2 / var)).reshape(b, k, 2, -1)
        slopes = (each[:, :, 0] - each[:, :, 1]) / (2 * step[:, :, None])
    return np.where(live[:, :, None], slopes.transpose(0, 2, 1), 0.0)
