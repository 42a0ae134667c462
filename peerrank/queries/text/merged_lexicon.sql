WITH finance AS (
    SELECT unnest(words) AS term, CAST(valence AS DOUBLE) AS valence
    FROM (VALUES
        (3, ['beat', 'beats', 'bullish']),
        (2.5, ['exceeded', 'surpassed', 'outperformed', 'upgrade', 'upgraded']),
        (2, ['record', 'raised', 'profitable', 'profitability', 'upside']),
        (1.5, ['growth', 'buyback', 'dividend']),
        (-1.5, ['below', 'uncertainty', 'restructuring']),
        (-2, ['loss', 'losses', 'declined', 'lowered', 'weak', 'headwinds', 'lawsuit', 'layoffs']),
        (-2.5, ['downgrade', 'downgraded', 'disappointing', 'recall', 'investigation', 'shortfall']),
        (-3, ['miss', 'missed', 'bearish', 'restatement', 'default']),
        (-3.5, ['bankruptcy', 'fraud'])) AS listed (valence, words)
)
SELECT term, valence, 'finance' AS origin FROM finance
UNION ALL
SELECT term, weight, 'base'
FROM lexicon_terms ANTI JOIN finance USING (term)
WHERE kind = 'valence' AND isfinite(weight)
