-- uses: price_by_characteristic, print_era
SELECT card_id, name, print_date, price, cmc, cmc_bucket, print_era.result AS print_era
FROM price_by_characteristic JOIN print_era USING (print_date)
