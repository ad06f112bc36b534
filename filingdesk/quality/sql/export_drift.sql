WITH traits AS (
    SELECT source_file, unnest(['status', 'state', 'amount_digits']) AS trait,
           unnest([status, state::VARCHAR,
                   length(ltrim(split_part(abs(amount)::VARCHAR, '.', 1), '0'))::VARCHAR]) AS value
    FROM ${classify_items}
), shares AS (
    SELECT source_file, trait, value, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY source_file, trait) AS own,
           sum(count(*)) OVER (PARTITION BY trait, value)
               / sum(count(*)) OVER (PARTITION BY trait) AS overall
    FROM traits
    GROUP BY source_file, trait, value
)
SELECT source_file, trait, (sum(n) OVER file)::BIGINT AS n_items,
       sum(greatest(own - overall, 0)) OVER file AS distance, value AS top_value,
       own AS file_share, overall AS overall_share
FROM shares
WINDOW file AS (PARTITION BY source_file, trait)
QUALIFY row_number() OVER (file ORDER BY own - overall DESC, value DESC) = 1
