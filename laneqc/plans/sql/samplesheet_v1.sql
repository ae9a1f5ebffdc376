with raw as (
  select sheet_path, unnest(string_split(content, chr(10))) as l, generate_subscripts(string_split(content, chr(10)), 1) as i
  from sample_sheets
), start as (
  select sheet_path, min(i) as s from raw where starts_with(l, '[Data]') group by sheet_path
), part as (
  select r.sheet_path, r.i - s.s as k, trim(r.l, ' ' || chr(9) || chr(13) || chr(10) || chr(12)) as line from raw r join start s on r.sheet_path = s.sheet_path where r.i > s.s
), rows_raw as (
  select r.sheet_path, (r.k - 1)::int as row_no, string_split(h.line, ',') as h, string_split(r.line, ',') as f
  from part r join part h on h.sheet_path = r.sheet_path and h.k = 1 where r.k > 1
)
select sheet_path, row_no,
  case when coalesce(list_position(h, 'Lane'), 0) > 0 then f[list_position(h, 'Lane')] end as "Lane",
  case when coalesce(list_position(h, 'Sample_ID'), 0) > 0 then f[list_position(h, 'Sample_ID')] end as "Sample_ID",
  case when coalesce(list_position(h, 'Sample_Name'), 0) > 0 then f[list_position(h, 'Sample_Name')] end as "Sample_Name",
  case when coalesce(list_position(h, 'Sample_Plate'), 0) > 0 then f[list_position(h, 'Sample_Plate')] end as "Sample_Plate",
  case when coalesce(list_position(h, 'Sample_Well'), 0) > 0 then f[list_position(h, 'Sample_Well')] end as "Sample_Well",
  case when coalesce(list_position(h, 'I7_Index_ID'), 0) > 0 then f[list_position(h, 'I7_Index_ID')] end as "I7_Index_ID",
  case when coalesce(list_position(h, 'index'), 0) > 0 then f[list_position(h, 'index')] end as "index",
  case when coalesce(list_position(h, 'I5_Index_ID'), 0) > 0 then f[list_position(h, 'I5_Index_ID')] end as "I5_Index_ID",
  case when coalesce(list_position(h, 'index2'), 0) > 0 then f[list_position(h, 'index2')] end as "index2",
  case when coalesce(list_position(h, 'Sample_Project'), 0) > 0 then f[list_position(h, 'Sample_Project')] end as "Sample_Project",
  case when coalesce(list_position(h, 'Description'), 0) > 0 then f[list_position(h, 'Description')] end as "Description",
  case when coalesce(list_position(h, 'Original_index'), 0) > 0 then f[list_position(h, 'Original_index')] end as "Original_index",
  case when coalesce(list_position(h, 'Original_Sample_ID'), 0) > 0 then f[list_position(h, 'Original_Sample_ID')] end as "Original_Sample_ID",
  case when coalesce(list_position(h, 'Original_Sample_Name'), 0) > 0 then f[list_position(h, 'Original_Sample_Name')] end as "Original_Sample_Name"
from rows_raw
