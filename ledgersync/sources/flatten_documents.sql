SELECT po_id, po_no, CAST(pos AS INTEGER) AS pos, l.line_id, l.seq, l.material_id, l.material_name, l.base_unit_id, l.price_unit_id
FROM (SELECT po_id, po_no, unnest(lines) AS l, generate_subscripts(lines, 1) AS pos FROM purchase_order) t
