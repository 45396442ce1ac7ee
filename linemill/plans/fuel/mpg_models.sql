-- The least-squares model of each model_key in the enclosing statement's training_rows, by Cramer's
-- rule on the covariances of acceleration (a), displacement (d), weight (w) and mpg (y).
WITH moments AS (
    SELECT model_key, count(*) AS n_records,
           avg(a) AS mean_a, avg(d) AS mean_d, avg(w) AS mean_w, avg(y) AS mean_y,
           var_pop(a) AS aa, var_pop(d) AS dd, var_pop(w) AS ww, var_pop(y) AS yy,
           covar_pop(a, d) AS ad, covar_pop(a, w) AS aw, covar_pop(d, w) AS dw,
           covar_pop(a, y) AS ay, covar_pop(d, y) AS dy, covar_pop(w, y) AS wy
    FROM (
        SELECT model_key, acceleration AS a, displacement AS d, weight AS w, mpg AS y
        FROM training_rows
    )
    GROUP BY model_key
), cofactors AS (
    SELECT *,
           dd * ww - dw * dw AS c_aa, aw * dw - ad * ww AS c_ad, ad * dw - aw * dd AS c_aw,
           aa * ww - aw * aw AS c_dd, ad * aw - aa * dw AS c_dw, aa * dd - ad * ad AS c_ww,
           aa * c_aa + ad * c_ad + aw * c_aw AS determinant,
           CASE WHEN determinant > 1e-12 * aa * dd * ww THEN determinant END AS divisor
    FROM moments
)
SELECT model_key, n_records,
       (c_aa * ay + c_ad * dy + c_aw * wy) / divisor AS coef_acceleration,
       (c_ad * ay + c_dd * dy + c_dw * wy) / divisor AS coef_displacement,
       (c_aw * ay + c_dw * dy + c_ww * wy) / divisor AS coef_weight,
       mean_y - coef_acceleration * mean_a - coef_displacement * mean_d - coef_weight * mean_w
           AS intercept,
       abs(yy - coef_acceleration * ay - coef_displacement * dy - coef_weight * wy) AS mse,
       1 - mse / nullif(yy, 0) AS r2
FROM cofactors
