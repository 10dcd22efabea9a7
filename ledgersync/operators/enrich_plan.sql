SELECT p.po_id, p.seq, p.material_id, p.material_seq, l.line_id, l.price_unit_id, l.base_unit_id,
    coalesce(l.material_name, '') AS material_desc, l.po_id IS NOT NULL AS line_matched
  FROM plan_import p LEFT JOIN (SELECT po_id, l.line_id, l.seq, l.material_id, l.material_name, l.base_unit_id, l.price_unit_id
  FROM (SELECT po_id, unnest(lines) AS l FROM purchase_order) t) l ON l.po_id = p.po_id AND l.material_id = p.material_id AND l.seq = p.material_seq
