from orderlake.cli import main

main()
