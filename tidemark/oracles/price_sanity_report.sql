SELECT * FROM (
  SELECT trading_symbol, trading_date,
         close_price IS NULL AS null_close,
         coalesce(open_price <= 0, false) OR coalesce(high_price <= 0, false)
           OR coalesce(low_price <= 0, false) OR coalesce(close_price <= 0, false) AS nonpositive_price,
         coalesce(high_price < low_price, false) AS high_below_low,
         coalesce(close_price < low_price, false) OR coalesce(close_price > high_price, false) AS close_outside_range,
         coalesce(open_price < low_price, false) OR coalesce(open_price > high_price, false) AS open_outside_range
  FROM market_bars
) x WHERE null_close OR nonpositive_price OR high_below_low OR close_outside_range OR open_outside_range
