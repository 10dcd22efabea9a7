SELECT bill_id, process_id FROM pay_bill
WHERE kind = 'payment' AND (sync_status IS NULL OR sync_status IN (0, 2)) AND len(list_filter(bank_lines, lambda l: l.bank_status = 'F')) > 0
