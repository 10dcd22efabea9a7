WITH g AS (SELECT po_id, seq, ratio, amount, is_prepay, remarks, material_id, material_seq, qty, price, count(*) AS copies
           FROM plan_import GROUP BY ALL),
e AS (SELECT p.po_id, p.seq, p.material_id, p.material_seq, l.line_id, l.price_unit_id, l.base_unit_id,
    coalesce(l.material_name, '') AS material_desc, l.po_id IS NOT NULL AS line_matched
  FROM plan_import p LEFT JOIN (SELECT po_id, l.line_id, l.seq, l.material_id, l.material_name, l.base_unit_id, l.price_unit_id
  FROM (SELECT po_id, unnest(lines) AS l FROM purchase_order) t) l ON l.po_id = p.po_id AND l.material_id = p.material_id AND l.seq = p.material_seq)
SELECT p.po_id, sum(g.copies) AS n_rows, sum(g.copies - 1) AS n_repeats,
  (SELECT sum(ratio) FROM plan_import x WHERE x.po_id = p.po_id) AS ratio_sum,
  coalesce((SELECT count(*) FILTER (WHERE ratio IS NULL) = 0 AND sum(ratio) = 100 FROM plan_import x WHERE x.po_id = p.po_id), false) AS ratio_ok,
  EXISTS (SELECT 1 FROM purchase_order o WHERE o.po_id = p.po_id) AS order_exists,
  (SELECT count(*) FROM e WHERE e.po_id = p.po_id AND NOT e.line_matched) AS n_unmatched
FROM (SELECT DISTINCT po_id FROM plan_import) p JOIN g ON g.po_id = p.po_id
GROUP BY p.po_id
