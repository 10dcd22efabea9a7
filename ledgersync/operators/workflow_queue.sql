SELECT kind, bill_id, process_id FROM (SELECT kind, bill_id, process_id, sync_status FROM pay_bill
  WHERE (sync_status IS NULL OR sync_status IN (0, 2)) AND ((kind = 'payment' AND len(list_filter(bank_lines, lambda l: l.bank_status = 'F')) > 0)
     OR (kind = 'refund' AND len(list_filter(bank_lines, lambda l: l.bank_status IN ('F', 'C'))) > 0))) q
