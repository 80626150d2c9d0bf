-- uses: outlet_rfm
SELECT shop, first_date, last_date, visits, net, seg FROM outlet_rfm
