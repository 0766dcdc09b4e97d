-- The features, with each row that has weather repeated per indicator month of its year.
SELECT features.*
FROM ${forecast_features} features
LEFT JOIN macro_indicators ON year(macro_indicators.month) = features.year AND is_hot IS NOT NULL
